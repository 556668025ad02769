"""Cohort and customer value jobs for shop purchases."""
