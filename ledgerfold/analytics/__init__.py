"""Additional account, client and loan features beyond the three metric tables."""
