"""Payment processing jobs: authorization and merchant health."""
