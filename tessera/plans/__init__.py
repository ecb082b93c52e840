"""End-to-end jobs. Each job is a function ``(spark, root, ...)`` over the tables in ``root``."""
