"""Ride-hailing trip metrics on Spark: streaming jobs, metric stores, reports and models."""
