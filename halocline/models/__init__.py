"""Statistical and machine learning models for store, archive and index data."""
