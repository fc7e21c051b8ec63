"""Model evaluation: exact ranking metrics, early stopping and blend weight search."""
