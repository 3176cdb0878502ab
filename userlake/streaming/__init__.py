"""Structured Streaming versions of the loads and dashboard figures."""
