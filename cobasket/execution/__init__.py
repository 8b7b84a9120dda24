"""Shared Spark execution utilities: checkpointing, skew-safe joins and global row numbering."""
