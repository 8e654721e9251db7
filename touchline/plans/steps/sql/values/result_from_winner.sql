SELECT match_id, venue, winner_result AS result FROM sides WHERE status = 'FINISHED'
