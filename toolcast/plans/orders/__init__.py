"""ETL from the order system's source tables to the order ledger."""
