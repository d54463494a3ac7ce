"""Complaint-type classifier: features, oversampling, split, forest, tuning, evaluation."""
