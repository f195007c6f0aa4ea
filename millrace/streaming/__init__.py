"""Structured Streaming jobs.

Each job takes streaming DataFrames and an output folder, and returns a `StreamJob` that can run indefinitely or process
the available data and stop. Checkpoints are stored in the output folder, and every output is keyed by micro-batch, so
a restart neither loses nor duplicates data. Jobs that depend on arrival order fail on an out-of-order batch.

Spark's state store is used where partial aggregation can reduce a hot key's rows before the shuffle. Its session
window, join and custom stateful operators send all rows for a key to one task, so jobs that need per-key ordering
keep their state in Parquet tables and use the batch operators that split hot keys.

The query functions ``(spark, data_dir)`` replay stored tables through a job and return its final output.
"""
