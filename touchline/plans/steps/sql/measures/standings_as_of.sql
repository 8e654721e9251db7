SELECT * EXCLUDE (cut) FROM cut_tables WHERE cut = 'matchday_19'
