"""Structured Streaming versions of the loads, restart-safe through checkpoints."""
