"""Readers for stored tables, saved JSON responses, CSV result sheets and databases. None use schema inference."""
