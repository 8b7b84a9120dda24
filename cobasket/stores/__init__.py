"""Tables that persist state across runs for incremental loads, merges and restarts."""
