"""Customer, account and loan metric tables, and the jobs that build and maintain their history."""
