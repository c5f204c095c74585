"""DataFrame operators of the ledger audit, grouped by subject."""
