"""Spark ML stages for classification, model evaluation and model explanation."""
