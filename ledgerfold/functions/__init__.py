"""Column functions that run in the JVM, never raise on malformed data and are independent of the session time zone."""
