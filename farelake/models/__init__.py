"""Models trained on cleaned trip data."""
