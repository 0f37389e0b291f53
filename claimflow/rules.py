"""Business constants shared across all layers."""

# A claim billed at this amount or more is high-value.
HIGH_VALUE_AMOUNT = 50_000

# Adjudication taking more days than this is slow; providers averaging above it are flagged as risky.
SLOW_TURNAROUND_DAYS = 15

# The accepted claim statuses and member genders.
PAID, DENIED, PENDING, REJECTED = STATUSES = ("PAID", "DENIED", "PENDING", "REJECTED")
GENDERS = ("M", "F", "OTHER")

REFUSED_STATUSES = (DENIED, REJECTED)
ADJUDICATED_STATUSES = (PAID, DENIED, REJECTED)
