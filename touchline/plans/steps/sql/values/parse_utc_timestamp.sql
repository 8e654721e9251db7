SELECT match_id, utc_date, strptime(utc_date, '%Y-%m-%dT%H:%M:%SZ') AS kickoff FROM league_matches
