"""Generic DataFrame operators with no log-specific logic."""
