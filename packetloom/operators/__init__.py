"""DataFrame transformations for traffic analysis."""
