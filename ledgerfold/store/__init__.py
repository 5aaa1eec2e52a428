"""The feature store: feature view definitions, point-in-time retrieval, serving tables and retention."""
