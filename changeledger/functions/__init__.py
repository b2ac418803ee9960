"""Column expressions for timestamps, money, IDs and JSON, all independent of the session time zone."""
