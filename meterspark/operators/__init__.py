"""DataFrame operators, parameterized by key and measure columns to suit any sensor panel data."""
