"""The warehouse built from the operators: clean layer, star schema, checks,
reports, incremental merges and load jobs."""
