"""Diagnosis prediction: train on imbalanced intake records and classify new records."""
