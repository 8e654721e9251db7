SELECT competition, season, team AS team_a, opponent AS team_b, count(*) FILTER (venue = 'H') AS a_hosts,
       count(*) FILTER (venue = 'A') AS b_hosts, if(a_hosts * b_hosts = 0, 'no_return', 'extra_meetings') AS verdict
FROM sides
WHERE team < opponent AND status <> 'CANCELLED'
GROUP BY competition, season, team, opponent
HAVING a_hosts * b_hosts <> 1
