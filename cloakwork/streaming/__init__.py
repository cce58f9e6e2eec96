"""Structured Streaming intake jobs that survive stops and restarts through their checkpoints."""
