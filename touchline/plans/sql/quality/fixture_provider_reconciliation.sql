WITH given AS (
    SELECT 'fixture' AS provider, league_id, season, e ->> '$.teams.home.name' AS home_name,
           e ->> '$.teams.away.name' AS away_name, (e ->> '$.fixture.id')::BIGINT AS provider_match_id,
           left(e ->> '$.fixture.date', 10)::DATE AS provider_date,
           (e ->> '$.goals.home') || '-' || (e ->> '$.goals.away') AS provider_score
    FROM (
        SELECT league_id, season, unnest(arg_max(document, (fetched_at, payload_id)) -> '$.response[*]') AS e
        FROM (SELECT *, try_cast(body AS JSON) AS document FROM linked_fixture_payloads)
        WHERE json_array_length(document, 'response') > 0
        GROUP BY league_id, season
    )
    WHERE (e ->> '$.fixture.status.short') = 'FT'
    UNION ALL
    SELECT 'catalogue', league_id, season, home_team, away_team, match_id, match_date, home_score || '-' || away_score
    FROM (SELECT DISTINCT * FROM linked_catalogue_matches)
),
league_links AS (
    SELECT provider, league_id, arg_max(competition, link_id) AS competition FROM provider_links GROUP BY ALL
),
team_links AS (
    SELECT provider, provider_team, arg_max(team, link_id) AS team FROM provider_links GROUP BY ALL
),
listed AS (
    SELECT competition, season, home_team, away_team, match_id AS listed_match_id, kickoff::DATE AS listed_date,
           home_goals || '-' || away_goals AS listed_score
    FROM matches
    WHERE status = 'FINISHED' AND listed_score IS NOT NULL
),
paired AS (
    SELECT DISTINCT ON (serial) r.*, listed_match_id, listed_date, listed_score
    FROM (
        SELECT *, row_number() OVER () AS serial
        FROM given
        LEFT JOIN league_links USING (provider, league_id)
        LEFT JOIN team_links h (provider, home_name, home_team) USING (provider, home_name)
        LEFT JOIN team_links a (provider, away_name, away_team) USING (provider, away_name)
        WHERE provider_score IS NOT NULL
    ) r
    LEFT JOIN listed l ON l.competition = r.competition AND l.season = r.season AND l.home_team = r.home_team
                      AND l.away_team = r.away_team AND abs(listed_date - provider_date) <= 3
    ORDER BY abs(listed_date - provider_date), listed_match_id
)
SELECT provider,
       CASE WHEN competition IS NULL OR home_team IS NULL OR away_team IS NULL THEN 'unmapped'
            WHEN listed_date IS NULL THEN 'provider_only'
            WHEN provider_score <> listed_score THEN 'score_differs'
            WHEN provider_date <> listed_date THEN 'date_differs' END AS verdict,
       provider_match_id, provider_date, provider_score, listed_match_id, listed_date, listed_score
FROM paired
WHERE verdict IS NOT NULL
UNION ALL
SELECT provider, 'listing_only', NULL, NULL, NULL, listed_match_id, listed_date, listed_score
FROM listed
JOIN (SELECT DISTINCT provider, competition, season FROM paired) USING (competition, season)
ANTI JOIN paired USING (provider, listed_match_id)
