SELECT match_id, competition, season, kickoff, status, matchday, home_team, away_team, home_goals, away_goals,
       last_updated,
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN match_id IN (SELECT match_id FROM league_matches) THEN 'updated'
            ELSE 'inserted' END AS action
FROM current_versions
