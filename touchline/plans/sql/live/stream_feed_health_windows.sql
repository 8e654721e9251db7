SELECT competition, date_trunc('hour', last_updated) AS window_start, count(*) AS updates,
       count(*) FILTER (status = 'FINISHED') AS finished_updates, count(*) FILTER (lag_seconds > 3600) AS late_updates,
       max(lag_seconds) AS max_lag_seconds
FROM deliveries
GROUP BY ALL
