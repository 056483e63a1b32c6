"""Batch loading and maintenance of warehouse tables."""
