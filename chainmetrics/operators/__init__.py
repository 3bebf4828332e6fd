"""DataFrame operators over the option chain: enrichment, checks, snapshots, analytics."""
