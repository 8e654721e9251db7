SELECT team, count(*) AS played, right(string_agg(result, '' ORDER BY kickoff, match_id), 5) AS form,
       length(string_split(string_agg(result, '' ORDER BY kickoff, match_id), 'L')[-1]) AS games_since_loss,
       last(match_id ORDER BY kickoff, match_id) AS last_match_id
FROM team_games
GROUP BY team
