"""Readers for event logs, the run catalogue and the configuration tables."""
