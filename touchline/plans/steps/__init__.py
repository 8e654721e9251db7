"""Individual job steps exposed as standalone queries, for inspecting one stage or metric at a time."""
