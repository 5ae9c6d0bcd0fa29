"""DataFrame-in, DataFrame-out operators: reports, data quality and upkeep."""
