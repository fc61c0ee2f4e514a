"""Structured Streaming jobs for the live feed and sensor telemetry."""
