"""DataFrame-to-DataFrame operators: running aggregates, alerts, windows,
joins, change capture, routing and partitioning."""
