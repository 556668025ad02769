"""Product usage jobs: engagement, retention, activation, sessions and funnels."""
