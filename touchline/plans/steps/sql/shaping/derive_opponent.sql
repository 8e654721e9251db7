SELECT match_id, venue, team, opponent FROM sides
