"""DataFrame-to-DataFrame operators: history analyses, page extraction, joins, normalisation."""
