SELECT match_id, venue, result FROM sides WHERE status = 'FINISHED'
