"""Near-duplicate document detection using SimHash and a Gray-ordered hierarchical index."""
