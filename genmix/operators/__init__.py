"""DataFrame-in, DataFrame-out operators over the generation data."""
