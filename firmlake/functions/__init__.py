"""Column expressions. All use built-in Spark functions and never fail on malformed values."""
