"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, because claims can be corrected at any time and late data must never be
dropped. Unbounded state is stored in tables instead of Spark's state store. Results are
independent of arrival order, micro-batch boundaries and restarts.
"""
