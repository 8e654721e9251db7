SELECT team AS team_a, opponent AS team_b, count(*) AS meetings, count(*) FILTER (margin > 0) AS a_wins,
       count(*) FILTER (margin = 0) AS draws, count(*) FILTER (margin < 0) AS b_wins,
       sum(goals_for)::BIGINT AS a_goals, sum(goals_against)::BIGINT AS b_goals, min(kickoff) AS first_kickoff,
       max(kickoff) AS last_kickoff,
       last(if(margin > 0, team, opponent) ORDER BY kickoff, match_id) FILTER (margin <> 0) AS last_winner
FROM team_games
WHERE team < opponent
GROUP BY ALL
