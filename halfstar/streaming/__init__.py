"""Structured Streaming jobs. Results are independent of arrival order, batching and restarts."""
