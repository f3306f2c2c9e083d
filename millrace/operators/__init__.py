"""DataFrame transformations built from native Spark expressions, aggregates and joins."""
