"""The log pipeline: extract CSV exports, transform the records and load the star schema."""
