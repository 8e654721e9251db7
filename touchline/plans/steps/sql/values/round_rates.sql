SELECT competition, season, team, round_even(win_rate * 100 * 10, 0) / 10 AS win_pct,
       round_even(goals_for_pg * 100, 0) / 100 AS goals_for_pg,
       round_even(goals_against_pg * 100, 0) / 100 AS goals_against_pg,
       round_even(goal_diff_pg * 100, 0) / 100 AS goal_diff_pg, round_even(points_pg * 100, 0) / 100 AS points_pg
FROM standings
