"""Structured Streaming jobs: incremental cleaning, quarantine, history and area-watch upserts."""
