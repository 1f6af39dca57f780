"""Collaboration networks and chord-diagram layouts as Spark jobs.

``sources`` reads and writes data, ``functions`` holds column expressions, and ``operators``,
``graph`` and ``models`` provide DataFrame transformations. ``streaming`` updates tables incrementally
as input arrives, and ``plans`` assembles all of these into jobs that run on an input directory.
"""
