"""Data quality checks for the source tables, the ledger and the training sets."""
