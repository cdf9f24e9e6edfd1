"""Load Kafka log exports into a star schema with PySpark, keep it up to date and report on it."""
