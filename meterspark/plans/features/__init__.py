"""Feature engineering: transformers, calendar flags, binning and categorical encoding."""
