"""Structured Streaming jobs that keep tables current between rebuilds, using the batch operators."""
