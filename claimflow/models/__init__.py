"""Data models for the clean, staging, fact, history and mart tables."""
