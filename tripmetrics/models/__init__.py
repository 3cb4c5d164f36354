"""Models trained on the trip data."""
