"""Retail banking feature engineering on Spark, from file ingestion to feature serving."""
