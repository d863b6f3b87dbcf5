"""DataFrame-to-DataFrame building blocks: ordered series, validation, merging, metrics and similarity search."""
