"""Detect and remove training documents that contain benchmark text, using suffix arrays."""
