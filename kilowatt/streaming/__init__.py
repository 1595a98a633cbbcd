"""Structured Streaming jobs over session records and telemetry cells."""
