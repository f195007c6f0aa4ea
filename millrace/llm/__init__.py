"""Text preparation for model training: filtering, deduplication, scanning, search, tokenisation and packing.

Nothing else in the library depends on this package. It requires the ``llm`` extra on both the driver and executors.
"""
