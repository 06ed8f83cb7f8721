"""Statistical and machine learning models for prices and scores."""
