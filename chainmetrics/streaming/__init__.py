"""Structured Streaming versions of the landing jobs: enrich, latest quotes, quality counters."""
