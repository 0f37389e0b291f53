"""Scheduled batch jobs: clean, load, build, and the daily pipeline that runs all three."""
