"""Always-current versions of the ledger jobs on Structured Streaming."""
