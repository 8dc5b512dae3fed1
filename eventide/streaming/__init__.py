"""Structured Streaming jobs: live detectors, running counts, loads and fan-out sinks."""
