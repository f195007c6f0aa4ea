"""Execution planning utilities: size checks, caching, checkpointing and resumable stages."""
