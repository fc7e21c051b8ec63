"""Storage for intermediate and output tables."""
