"""Readers for CSV exports, Kafka topics and tables of records."""
