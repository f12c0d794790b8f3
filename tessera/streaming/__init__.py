"""Structured Streaming jobs (telemetry windows, alerts) sharing transforms with batch."""
