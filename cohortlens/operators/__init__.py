"""Generic DataFrame operators: counts, rates, pivots, summaries, correlations, records, metrics."""
