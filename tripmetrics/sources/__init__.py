"""Data sources and sinks: input files, message logs and output tables."""
