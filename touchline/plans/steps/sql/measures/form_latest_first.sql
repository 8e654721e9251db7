SELECT competition, season, team, reverse(form) AS form_latest_first FROM standings
