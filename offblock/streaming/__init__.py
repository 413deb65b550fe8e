"""Structured Streaming jobs that keep warehouse tables current as records arrive."""
