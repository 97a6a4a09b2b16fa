"""DataFrame-to-DataFrame building blocks: filters, joins, rollups, windows, alerts."""
