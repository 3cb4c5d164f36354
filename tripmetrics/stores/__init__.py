"""The two stores for window results: lifetime tables and a TTL cache."""
