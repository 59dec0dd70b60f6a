"""Trip and job usage models, trained and scored on Spark."""
