SELECT match_id, row_number() OVER periods::INT AS version_no, status, kickoff, home_goals, away_goals,
       last_updated AS valid_from, lead(last_updated) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM (
    FROM versions
    QUALIFY (status, kickoff, home_goals, away_goals) IS DISTINCT FROM
            lag((status, kickoff, home_goals, away_goals)) OVER (PARTITION BY match_id ORDER BY version)
)
WINDOW periods AS (PARTITION BY match_id ORDER BY version)
