"""Tidy-data rules: standardise missing values, strip units, normalise dates and unpivot to long format."""
