"""Employee jobs: salaries, pairings and the reporting hierarchy."""
