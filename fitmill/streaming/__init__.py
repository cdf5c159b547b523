"""Structured Streaming jobs for scoring, lookups, monitoring and retraining."""
