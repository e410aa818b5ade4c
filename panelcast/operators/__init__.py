"""DataFrame-to-DataFrame operators: cleaning, encoding, statistics, joins,
fills, ranking, sequences, folds, metrics and profiles."""
