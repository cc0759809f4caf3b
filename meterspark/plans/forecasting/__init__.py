"""Consumption models, from simple baselines to the persisted forecast."""
