"""Batch jobs that load, transform, publish and serve the warehouse tables."""
