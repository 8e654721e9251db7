SELECT match_date AS written, day AS match_date FROM sheet_rows LEFT JOIN day_first_dates ON written = match_date
