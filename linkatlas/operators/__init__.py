"""DataFrame-to-DataFrame transformations. Operators write only intermediate tables."""
