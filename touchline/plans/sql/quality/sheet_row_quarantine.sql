SELECT season, division, match_date, home_team, away_team, fthg, ftag,
       CASE WHEN filled = 1 THEN 'blank'
            WHEN division || home_team || away_team IS NULL THEN 'missing_name'
            WHEN day IS NULL THEN 'bad_date'
            WHEN fthg + ftag IS NULL THEN 'missing_goals'
            WHEN ftr <> ['A', 'D', 'H'][sign(fthg - ftag) + 2] THEN 'result_mismatch'
            WHEN hthg > fthg OR htag > ftag OR home_on_target > home_shots OR away_on_target > away_shots
                THEN 'impossible_counts'
            WHEN copy > 1 THEN 'repeat' END AS reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY r) AS copy,
           list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))) AS filled
    FROM sheet_rows r
)
LEFT JOIN day_first_dates ON written = match_date
WHERE reason IS NOT NULL
