"""Models trained on the artist network and on search responses."""
