"""Sources and sinks: landed chain files, the stored enriched chain, vendor feeds, spot marks."""
