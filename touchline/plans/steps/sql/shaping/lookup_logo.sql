SELECT DISTINCT team, logo_url FROM sides LEFT JOIN team_logos USING (team) WHERE team IS NOT NULL
