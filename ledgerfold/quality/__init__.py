"""Data quality checks for source tables and monitoring of the features built from them."""
