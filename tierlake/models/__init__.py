"""Splitting, encoding, fitting, tuning and validating classifiers with Spark ML."""
