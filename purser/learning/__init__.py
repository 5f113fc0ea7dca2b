"""Training, tuning and inspection of binary classifiers on any table of prepared features."""
