"""Jobs over whole tables: batch runs, stores, logs and the per-dataset runners."""
