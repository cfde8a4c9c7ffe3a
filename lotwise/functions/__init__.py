"""Column expressions for time, parsing and distances, all independent of the session time zone."""
