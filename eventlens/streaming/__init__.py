"""Structured Streaming versions of the incremental jobs (see ``jobs``)."""
