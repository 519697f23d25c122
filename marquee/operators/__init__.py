"""Generic DataFrame operators: cleaning, joins, aggregates, ranking, profiling, features, models."""
