"""Warehouse tables and the transformations that build and refresh them."""
