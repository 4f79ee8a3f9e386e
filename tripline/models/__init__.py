"""Classifiers, clustering and anomaly models, trained for all folds or groups at once."""
