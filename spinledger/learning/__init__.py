"""Models trained on historical warehouse data. Predictions are returned with held-out actuals for evaluation."""
