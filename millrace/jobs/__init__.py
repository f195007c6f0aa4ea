"""Batch jobs, grouped by domain.

Each job is a function that takes DataFrames named after their source tables, plus output locations and parameters. A
companion query function ``(spark, data_dir)`` runs the job with its defaults on a data directory, writes any outputs
to scratch storage and returns the result.
"""
