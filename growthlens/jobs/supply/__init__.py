"""Inventory and supplier jobs."""
