SELECT payload_id, competition, season, status_filter, fetched_at, element_no, match_id, kickoff, status, matchday,
       home_team, away_team, winner, home_goals, away_goals
FROM match_elements
