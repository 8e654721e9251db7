"""Batch job entry points that process their inputs, write to an output folder and report metrics."""
