"""Readers and writers for input tables, the raw and clean zones, and stored tables."""
