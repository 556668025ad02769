"""Column expressions shared by the operators: calendar periods, elapsed time and ratios."""
