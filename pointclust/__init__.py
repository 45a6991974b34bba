"""pointclust: k-means clustering, silhouette scoring and chart data for 2-D points on Spark.

Every job is a Spark DataFrame plan: points are scanned and filtered once, k-means passes
aggregate k rows per partition, the exact silhouette is tiled into bounded block pairs, and
change feeds are merged with window functions or Structured Streaming.
"""

__version__ = "0.1.0"
