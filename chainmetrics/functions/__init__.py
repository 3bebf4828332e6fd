"""Column expressions shared by the jobs: parsers, per-contract metrics, option pricing."""
