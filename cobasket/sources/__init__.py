"""Input readers and result writers. All paths are passed as arguments."""
