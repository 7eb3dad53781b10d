"""Classifier evaluation on holdout predictions, for any number of runs at once."""
