"""DataFrame-to-DataFrame building blocks: users and totals, filters, joins, ranking, aggregates, sampling and change merges."""
