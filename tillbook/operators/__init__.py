"""Relational operators over the ledger tables.  Each is a function from DataFrames to DataFrames."""
