"""Shared storage for intermediate tables that survive executor loss and for tables updated in batches."""
