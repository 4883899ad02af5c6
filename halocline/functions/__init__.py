"""Column expressions. All are native, and none depends on the session's time zone."""
