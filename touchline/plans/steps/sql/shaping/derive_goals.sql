SELECT match_id, venue, goals_for, goals_against FROM sides
