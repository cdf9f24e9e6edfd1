"""Additional dimensions, fact tables and surrogate key strategies for the log star schema."""
