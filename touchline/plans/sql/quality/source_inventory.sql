SELECT source, competition, count(*) AS row_count, count(DISTINCT season) AS seasons, min(season) AS first_season,
       max(season) AS last_season, count(DISTINCT name) AS home_teams
FROM (
    SELECT 'league_matches' AS source, competition, season, home_team.short_name AS name FROM league_matches
    UNION ALL
    SELECT 'match_updates', competition, season, home_team.short_name FROM match_updates
    UNION ALL
    SELECT 'sheet_rows', division, season, home_team FROM sheet_rows
)
GROUP BY ALL
