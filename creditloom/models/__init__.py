"""Risk models: MLlib training, the model registry and scoring."""
