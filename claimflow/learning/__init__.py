"""Models trained on historical claims: refusals, turnaround, member cost, volume, segments, fraud."""
