"""Structured Streaming jobs: link stream, index stream, throttle stream, ingest stream."""
