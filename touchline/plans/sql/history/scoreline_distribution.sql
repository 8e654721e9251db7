SELECT competition, home_goals || '-' || away_goals AS score, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY competition) AS share,
       row_number() OVER (PARTITION BY competition ORDER BY count(*) DESC, home_goals, away_goals)::INT
           AS frequency_rank
FROM listing
WHERE status = 'FINISHED' AND home_goals + away_goals IS NOT NULL
GROUP BY competition, home_goals, away_goals
