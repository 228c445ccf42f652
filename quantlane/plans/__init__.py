"""Composite jobs built from the operators: features, models, signals and snapshots."""
