"""DataFrame operators: preparation, k-means, silhouette, labels, change feeds and reports."""
