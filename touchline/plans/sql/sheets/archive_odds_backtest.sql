SELECT season_code, outcome, floor(least(odds, 10))::INT AS odds_band, count(*) AS bets,
       count(*) FILTER (outcome = happened) AS wins, wins / bets AS win_rate, avg(1 / odds / book) AS implied_rate,
       avg(if(outcome = happened, odds, 0)) AS mean_payout
FROM (
    SELECT left(file_path, 4) AS season_code, unnest(['H', 'D', 'A']) AS outcome,
           unnest([c['OddsH'], c['OddsD'], c['OddsA']]) AS odds,
           1 / c['OddsH'] + 1 / c['OddsD'] + 1 / c['OddsA'] AS book,
           ['A', 'D', 'H'][sign(c['FTHG'] - c['FTAG']) + 2] AS happened
    FROM (
        SELECT file_path, map_from_entries(list((field, try_cast(cell AS DOUBLE)))) AS c
        FROM file_cells JOIN header_cells USING (file_path, place)
        WHERE field IN ('FTHG', 'FTAG') AND regexp_full_match(cell, '[+-]?\d+')
           OR field IN ('OddsH', 'OddsD', 'OddsA') AND regexp_full_match(cell, '\d+(\.\d+)?')
              AND try_cast(cell AS DOUBLE) > 1
        GROUP BY file_path, line_no
        HAVING count(*) = 5
    )
)
GROUP BY 1, 2, 3
