"""DataFrame operators: cleaning, KPI aggregates, counter-store reads, tables."""
