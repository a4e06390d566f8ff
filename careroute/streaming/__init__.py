"""Structured Streaming jobs: each reads a table folder as a file stream, checkpoints, and
resumes after a stop without losing or repeating work."""
