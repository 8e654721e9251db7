"""Machine learning models. Each job trains on historical data, saves the model, and reports its held-out error."""
