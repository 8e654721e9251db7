SELECT * EXCLUDE (status_filter, fetched_at) FROM match_elements
