"""Predictive models and statistical estimators.

Features are built with the same aggregates and windows as the reports. Models are fitted on the
cluster, and only their coefficients are collected to the driver. Scores are deterministic.
"""
