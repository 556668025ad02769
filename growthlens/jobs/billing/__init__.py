"""Subscription jobs: customer movement, churn and recurring revenue."""
