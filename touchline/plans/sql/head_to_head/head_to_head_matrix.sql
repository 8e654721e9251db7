SELECT * FROM meetings
