"""Exploratory data analysis: daily means, distributions, correlations and comparisons."""
