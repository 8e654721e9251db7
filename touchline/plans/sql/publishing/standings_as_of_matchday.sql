SELECT * FROM cut_tables WHERE cut IN ('matchday_3', 'latest')
