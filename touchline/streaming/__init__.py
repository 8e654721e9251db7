"""Structured Streaming jobs that keep stored tables up to date.

The jobs do not use watermarks, because corrections can arrive weeks late and must still be applied. Each job can
be stopped at any time and restarted with the same folder.
"""
