"""Structured Streaming jobs that keep the raw layer, payments, features and expected loss current."""
