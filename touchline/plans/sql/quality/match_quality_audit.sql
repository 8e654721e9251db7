SELECT competition, season, count(*) AS match_count, count(*) FILTER (status = 'FINISHED') AS finished,
       count(*) FILTER (status = 'FINISHED' AND home_goals + away_goals IS NULL) AS missing_goals,
       count(*) - count(home_team || away_team) AS missing_team,
       count(*) FILTER (home_team = away_team) AS self_matches, count(*) - count(matchday) AS missing_matchday,
       count(*) FILTER (
           status = 'FINISHED' AND winner <> ['AWAY_TEAM', 'DRAW', 'HOME_TEAM'][sign(home_goals - away_goals) + 2]
       ) AS winner_conflicts,
       count(home_team || away_team)
       - count(DISTINCT (kickoff, home_team, away_team)) FILTER (home_team || away_team IS NOT NULL) AS double_listed,
       count(*) FILTER (
           status IN ('SCHEDULED', 'IN_PLAY', 'PAUSED')
           AND kickoff + INTERVAL 24 HOURS < (SELECT max(last_updated) FROM league_matches)
       ) AS overdue
FROM listing
GROUP BY competition, season
