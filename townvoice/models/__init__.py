"""Text encoders, answer generators and models trained on reviews."""
