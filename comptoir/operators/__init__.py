"""DataFrame-to-DataFrame transformations: cleaning, joins, aggregates,
windows and checks.  Each function takes column data, never paths."""
