"""Structured Streaming jobs. Each ``start_*`` function returns its running query.

Results are independent of arrival order, batch size and restarts. Late data is always accepted, so
long-lived state is kept in stored tables rather than a state store, which would grow without bound.
"""
