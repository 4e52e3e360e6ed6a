"""Readmission modelling: exact stratified split, feature layout fitted on training rows,
MLlib classifiers and evaluation metrics computed as distributed aggregates."""
