"""DataFrame-to-DataFrame operators. Each takes and returns typed DataFrames and
adds no action, so callers compose them into one plan that Catalyst optimizes."""
