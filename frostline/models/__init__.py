"""Training, persistence and scoring for anomaly and demand models."""
