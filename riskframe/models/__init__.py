"""Machine learning models: fraud probability, score calibration, peer groups, forecasts and anomaly scores."""
