SELECT payload_id, strftime(fetched_at, '%Y%m%d') AS run_date, strftime(fetched_at, '%Y%m%d-%H%M') AS run_stamp
FROM match_payloads
