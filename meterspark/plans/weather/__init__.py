"""Imputation, local time conversion and auditing of the weather time series."""
