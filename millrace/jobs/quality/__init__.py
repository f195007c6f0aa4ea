"""Data quality checks on the event log: duplicates, arrival delays, volume and ledger reconciliation."""
