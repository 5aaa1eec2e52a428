"""Jobs that ingest the bank's file deliveries into typed tables."""
