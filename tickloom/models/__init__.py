"""Training, persistence and inference for direction, price and headline models."""
