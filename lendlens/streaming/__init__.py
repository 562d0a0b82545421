"""Structured Streaming jobs over the bank feed and the receivables ledger."""
