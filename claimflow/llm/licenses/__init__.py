"""Detect licence texts, notices, names and links using ordered signature rules."""
