SELECT feed_name, team, team <> feed_name AS renamed, appearances, logo
FROM (
    SELECT feed_name, coalesce(team, feed_name) AS team, count(*) AS appearances
    FROM (SELECT unnest([home_team, away_team]) AS feed_name FROM listing)
    LEFT JOIN team_aliases ON alias_name = feed_name
    WHERE feed_name IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN logos USING (team)
