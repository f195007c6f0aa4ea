"""Jobs that turn raw text into clean, typed events: ingestion, profiling, cleaning, quality gating and replay."""
