"""DataFrame transformations: the scorers and their shared steps."""
