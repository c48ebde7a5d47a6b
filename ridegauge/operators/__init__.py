"""DataFrame-to-DataFrame transformations. They do not publish output or depend on input paths."""
