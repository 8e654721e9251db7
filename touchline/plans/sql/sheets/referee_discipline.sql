WITH carded AS (
    SELECT lower(trim(referee, ' ')) AS referee, home_yellow + away_yellow AS yellow, home_red + away_red AS red,
           away_yellow + away_red AS away_cards, avg(yellow + red) OVER (PARTITION BY division, season) AS usual
    FROM (SELECT DISTINCT * FROM sheet_rows)
    WHERE division IS NOT NULL AND yellow + red IS NOT NULL
)
SELECT referee, count(*) AS games, sum(yellow)::BIGINT AS yellows, sum(red)::BIGINT AS reds,
       avg(yellow + red) AS cards_pg, sum(away_cards) / nullif(yellows + reds, 0) AS away_card_share,
       (yellows + reds) / nullif(sum(usual), 0) AS strictness
FROM carded
WHERE referee <> ''
GROUP BY referee
