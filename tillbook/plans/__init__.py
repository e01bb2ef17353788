"""Composed reports and runnable jobs over a folder of ledger tables."""
