SELECT *, date_sub('second', started_at, finished_at) AS duration_seconds, finished_at IS NULL AS overdue
FROM (
    SELECT *, (
        SELECT min(last_updated)
        FROM deliveries d
        WHERE d.match_id = s.match_id AND status = 'FINISHED'
          AND last_updated BETWEEN started_at AND started_at + INTERVAL 3 HOURS
    ) AS finished_at
    FROM (SELECT match_id, min(last_updated) AS started_at FROM deliveries WHERE status = 'IN_PLAY' GROUP BY ALL) s
)
