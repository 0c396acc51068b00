"""Readers of the raw feeds and landed files, and the warehouse tables they load."""
