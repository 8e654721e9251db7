SELECT match_id, venue, team FROM sides
