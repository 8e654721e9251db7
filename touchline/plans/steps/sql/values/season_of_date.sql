SELECT match_id, season, year(kickoff - INTERVAL 7 MONTHS)::INT AS season_by_date FROM listing
