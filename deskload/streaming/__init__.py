"""Structured Streaming jobs whose final state matches the batch result, regardless of batching, order or restarts."""
