"""Prepare text corpora for training language models: filter, deduplicate, score, mix, tokenize and shard.

Operators that return one row per input row accept ``keep``, the input columns to pass through to the output.
A result column replaces a passthrough column of the same name; other input columns cannot cause name collisions.
"""
