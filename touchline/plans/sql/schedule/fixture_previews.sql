WITH before AS (
    SELECT f.match_id, f.venue, f.team,
           coalesce(right(string_agg(g.result, '' ORDER BY g.kickoff, g.match_id), 5), '') AS form,
           count(*) FILTER (g.opponent = f.opponent) AS met,
           count(*) FILTER (g.opponent = f.opponent AND g.margin > 0) AS wins,
           last(g.match_id ORDER BY g.kickoff, g.match_id) FILTER (g.opponent = f.opponent) AS last_meeting_id
    FROM team_fixtures f LEFT JOIN team_games g ON g.team = f.team AND g.kickoff < f.kickoff
    GROUP BY ALL
)
SELECT match_id, h.team AS home_team, a.team AS away_team, h.form AS home_form, a.form AS away_form, h.met AS meetings,
       h.wins AS home_team_wins, a.wins AS away_team_wins, h.last_meeting_id
FROM before h JOIN before a USING (match_id)
WHERE h.venue = 'H' AND a.venue = 'A'
