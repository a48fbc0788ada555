"""Fitting, tuning, saving and explaining binary classifiers with MLlib."""
