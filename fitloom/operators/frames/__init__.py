"""Common DataFrame operations: columns, rows, sorting, joins, sets, grouping, reshaping and missing values."""
