SELECT f.competition, f.season, f.team, count(*) AS fixtures, count(*) FILTER (venue = 'H') AS home_fixtures,
       avg(points_pg) AS opponent_strength, avg(points_pg) FILTER (fixture_no <= 5) AS next_five_strength
FROM team_fixtures f
LEFT JOIN standings o ON o.competition = f.competition AND o.season = f.season AND o.team = f.opponent
GROUP BY ALL
