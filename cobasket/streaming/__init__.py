"""Structured Streaming jobs. Each stores its results and checkpoints in a single directory.

Final results are independent of micro-batch boundaries and row arrival order. Restarting a job
from the same directory neither loses nor duplicates data.
"""
