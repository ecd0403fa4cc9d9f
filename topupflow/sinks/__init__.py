"""Writers for the serving stores and the offset ledger."""
