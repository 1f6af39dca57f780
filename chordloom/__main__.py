"""Entry point for ``python -m chordloom`` and ``spark-submit``."""

from chordloom.cli import main

if __name__ == "__main__":
    main()
