"""Movie-rating analytics on Apache Spark: from raw exports to keyed result tables."""
