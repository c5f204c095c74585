"""Multi-step plans: the medallion refresh, incremental merges and the audit flow."""
