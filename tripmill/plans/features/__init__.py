"""Point-in-time correct feature tables at zone-day and trip granularity."""
