SELECT match_id, venue, result, points FROM sides WHERE status = 'FINISHED'
