"""Graph features derived from shared accounts and transfers."""
