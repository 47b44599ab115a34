"""Jobs built from the operators: daily and monthly feeds, backfills, the price
table, coverage, freshness and analytics reports."""
