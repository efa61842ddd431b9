"""Structured Streaming jobs that keep stored tables up to date.

Duplicates and corrections can arrive years late, so the jobs use no watermarks and never drop late
data. Long-lived state is stored in tables rather than in executor memory. Results are
independent of arrival order, batch sizes and restarts.
"""
