"""What-if analyses for tuning a run's mode, routes, factors, threshold and levels."""
