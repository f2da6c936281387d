"""Structured Streaming versions of the jobs: archives as they land, key alerts,
latest booking versions and landing arrival counts."""
