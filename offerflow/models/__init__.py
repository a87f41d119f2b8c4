"""Models that predict unstated offer attributes. Training saves a model; scoring needs only the saved model."""
