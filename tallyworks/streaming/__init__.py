"""Structured Streaming jobs: continuous refresh, the anomaly rule kept current, report extraction."""
