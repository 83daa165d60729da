"""Data quality audits for what the load would lose, drop or double-count, as it cleans no data."""
