"""Jobs that build the wide tables and split, sort and sample readings."""
