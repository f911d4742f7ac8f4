"""Structured Streaming jobs that maintain trip aggregates and the trips table as records arrive."""
