"""Readers for raw tables and storage for job results."""
