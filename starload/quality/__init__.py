"""Checks of what arrives, what parsing loses and what ends up in the warehouse."""
