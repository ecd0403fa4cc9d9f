"""Readers for the log topic, landed tables, log files, dimension and ledger."""
