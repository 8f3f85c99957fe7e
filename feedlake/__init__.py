"""feedlake: turn landed transaction feeds into clean, queryable tables on Spark."""
