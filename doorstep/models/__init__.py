"""Statistical and machine learning models for listings."""
