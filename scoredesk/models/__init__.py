"""Training, serving and evaluation of the scoring models."""
