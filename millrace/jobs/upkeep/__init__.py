"""Table maintenance: file layout, skew, compaction and data erasure."""
