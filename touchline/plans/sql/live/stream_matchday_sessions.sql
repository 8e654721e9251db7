WITH gaps AS (
    SELECT *, last_updated > lag(last_updated) OVER (PARTITION BY competition ORDER BY last_updated) + INTERVAL 2 HOURS
                  AS opens
    FROM deliveries
    WHERE status IN ('IN_PLAY', 'PAUSED', 'FINISHED')
)
SELECT competition, min(last_updated) AS first_update, max(last_updated) AS last_update, count(*) AS updates,
       count(*) FILTER (status = 'FINISHED') AS finished_updates
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY competition ORDER BY last_updated) AS spell FROM gaps)
GROUP BY competition, spell
