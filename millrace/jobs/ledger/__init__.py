"""Transaction history, ranking and reporting jobs for the payment ledger."""
