"""Table maintenance: merges, repairs, restatements and retention."""
