"""Where rows come from and go to: the bank's tables, delimited files, the catalog and stored tables."""
