"""DataFrame operators: zones, splits, k-means, features, reports, ordering."""
