"""Player behaviour models, trained and scored on Spark."""
