"""DataFrame-to-DataFrame operators: counting, ranking, joins, graphs, sketches."""
