"""DataFrame-to-DataFrame transformations. None of them writes to an output directory."""
