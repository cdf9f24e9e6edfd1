"""A Parquet-backed star schema, loaded from declarative dimension and fact table definitions."""
