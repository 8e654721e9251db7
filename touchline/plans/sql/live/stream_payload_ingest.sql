SELECT competition, season, match_id, kickoff, status, matchday, home_team, away_team, home_goals, away_goals,
       min(fetched_at) OVER sightings AS first_seen, fetched_at AS last_seen
FROM match_elements
WHERE match_id IS NOT NULL
WINDOW sightings AS (PARTITION BY competition, season, match_id)
QUALIFY row_number() OVER (sightings ORDER BY fetched_at DESC, payload_id DESC, element_no DESC) = 1
