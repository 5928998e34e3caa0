"""DataFrame transforms. Each works on batch and streaming DataFrames alike."""
