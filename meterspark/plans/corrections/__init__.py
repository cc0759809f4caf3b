"""Incremental updates to stored tables from late-arriving and corrected readings."""
