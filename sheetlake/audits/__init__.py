"""Read-only data quality audits for sheets, loads, rules and tables."""
