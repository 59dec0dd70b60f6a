"""Daily Spark jobs over a versioned table of taxi trips, with a ledger of their resource usage."""
