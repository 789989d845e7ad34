"""DataFrame-to-DataFrame transformations: validation, features, sampling and metrics."""
