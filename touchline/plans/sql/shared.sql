-- Relations that the statements of several queries build on (DuckDB dialect).
WITH listing AS (
    SELECT match_id, competition, season, strptime(utc_date, '%Y-%m-%dT%H:%M:%SZ') AS kickoff, status, matchday,
           home_team.short_name AS home_team, away_team.short_name AS away_team, score.winner AS winner,
           score.full_time.home AS home_goals, score.full_time.away AS away_goals, last_updated
    FROM league_matches
),
deliveries AS (
    SELECT DISTINCT match_id, competition, season, strptime(utc_date, '%Y-%m-%dT%H:%M:%SZ') AS kickoff, status,
           matchday, home_team.short_name AS home_team, away_team.short_name AS away_team, score.winner AS winner,
           score.full_time.home AS home_goals, score.full_time.away AS away_goals, last_updated, update_id,
           received_at, (epoch_us(received_at) - epoch_us(last_updated)) // 1000000 AS lag_seconds
    FROM match_updates
),
versions AS (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY last_updated, update_id NULLS FIRST) AS version
    FROM (FROM listing UNION ALL BY NAME FROM deliveries)
),
current_versions AS (
    FROM versions QUALIFY version = max(version) OVER (PARTITION BY match_id)
),
matches AS (
    SELECT m.* REPLACE (coalesce(h.team, home_team) AS home_team, coalesce(a.team, away_team) AS away_team)
    FROM listing m
    LEFT JOIN team_aliases h ON h.alias_name = m.home_team
    LEFT JOIN team_aliases a ON a.alias_name = m.away_team
),
games AS (
    FROM matches WHERE status = 'FINISHED' AND home_team <> away_team AND home_goals + away_goals IS NOT NULL
),
sides AS (
    SELECT *, home_goals || '-' || away_goals AS score, goals_for - goals_against AS margin,
           ['L', 'D', 'W'][sign(margin) + 2] AS result, [0, 1, 3][sign(margin) + 2] AS points,
           CASE winner || venue WHEN 'HOME_TEAMH' THEN 'W' WHEN 'AWAY_TEAMA' THEN 'W'
                                WHEN 'HOME_TEAMA' THEN 'L' WHEN 'AWAY_TEAMH' THEN 'L' ELSE 'D' END AS winner_result
    FROM (
        SELECT *, 'H' AS venue, home_team AS team, away_team AS opponent,
               home_goals AS goals_for, away_goals AS goals_against
        FROM matches
        UNION ALL
        SELECT *, 'A', away_team, home_team, away_goals, home_goals FROM matches
    )
),
team_games AS (
    SELECT *, row_number() OVER (PARTITION BY competition, season, team ORDER BY kickoff, match_id) AS game_no
    FROM sides
    WHERE status = 'FINISHED' AND team <> opponent AND result IS NOT NULL
),
team_fixtures AS (
    SELECT *, opponent || ' (' || venue || ')' AS label,
           row_number() OVER (PARTITION BY competition, season, team ORDER BY kickoff, match_id) AS fixture_no
    FROM sides
    WHERE status = 'SCHEDULED' AND team <> opponent
),
running_leagues AS (
    SELECT DISTINCT competition, season FROM listing WHERE status = 'SCHEDULED'
),
team_totals AS (
    SELECT competition, season, team, count(*) AS played, count(*) FILTER (margin > 0) AS won,
           count(*) FILTER (margin = 0) AS drawn, count(*) FILTER (margin < 0) AS lost,
           sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
           sum(margin)::BIGINT AS goal_diff, sum(points)::BIGINT AS points,
           count(*) FILTER (goals_against = 0) AS clean_sheets,
           avg(points) FILTER (venue = 'H') AS home_points_pg, avg(points) FILTER (venue = 'A') AS away_points_pg,
           string_agg(result, '' ORDER BY game_no) AS results,
           list_sum(list(points ORDER BY game_no DESC)[:5])::BIGINT AS form_points,
           list_sum(list(margin ORDER BY game_no DESC)[:5])::BIGINT AS form_goal_diff
    FROM team_games
    GROUP BY ALL
),
standings AS (
    SELECT *, won / played AS win_rate, goals_for / played AS goals_for_pg, points / played AS points_pg,
           goals_against / played AS goals_against_pg, goal_diff / played AS goal_diff_pg,
           (38 - played) * 3 + points AS max_points, points / played * (38 - played) + points AS expected_points,
           right(results, 5) AS form, right(results, 5)[1] AS f5, right(results, 4)[1] AS f4,
           right(results, 3)[1] AS f3, right(results, 2)[1] AS f2, right(results, 1) AS f1,
           list_max([length(run) FOR run IN string_split(results, 'L')]) AS longest_unbeaten,
           length(string_split(results, 'L')[-1]) AS games_since_loss,
           row_number() OVER (league ORDER BY points DESC, goal_diff DESC, team)::INT AS position,
           row_number() OVER (league ORDER BY points DESC, goal_diff DESC, goals_for DESC, team)::INT
               AS position_by_goals
    FROM team_totals
    WINDOW league AS (PARTITION BY competition, season)
),
previous_standings AS (
    SELECT competition, season, team, sum(points)::BIGINT AS previous_points,
           sum(margin)::BIGINT AS previous_goal_diff,
           row_number() OVER (PARTITION BY competition, season ORDER BY sum(points) DESC, sum(margin) DESC, team)::INT
               AS previous_position
    FROM (FROM team_games QUALIFY (matchday = max(matchday) OVER (PARTITION BY competition, season)) IS NOT TRUE)
    GROUP BY competition, season, team
),
movement AS (
    SELECT *, coalesce(['▲', '=', '▼'][sign(position - previous_position) + 2], '=') AS position_change
    FROM standings LEFT JOIN previous_standings USING (competition, season, team)
),
meetings AS (
    SELECT competition, season, team, opponent, count(*) AS meetings, sum(points)::BIGINT AS points_taken,
           points_taken / (3 * count(*)) AS share_taken, 3 * (2 - count(*)) AS points_remaining,
           arg_min(score, game_no) FILTER (venue = 'H') AS home_score,
           arg_min(score, game_no) FILTER (venue = 'A') AS away_score
    FROM team_games
    GROUP BY competition, season, team, opponent
),
focus_records AS (
    SELECT competition, season, opponent AS team, points_taken, share_taken, points_remaining,
           home_score AS focus_home_score, away_score AS focus_away_score
    FROM meetings SEMI JOIN focus_teams USING (competition, team)
),
logos AS (
    SELECT team, '<img src="' || logo_url || '" height="30" alt="logo">' AS logo FROM team_logos
),
matchday_tables AS (
    SELECT d.competition, d.season, d.matchday, g.team, count(*) FILTER (g.matchday <= d.matchday) AS played,
           sum(if(g.matchday <= d.matchday, g.goals_for, 0))::BIGINT AS scored,
           sum(if(g.matchday <= d.matchday, g.margin, 0))::BIGINT AS goal_diff,
           sum(if(g.matchday <= d.matchday, g.points, 0))::BIGINT AS earned,
           row_number() OVER (
               PARTITION BY d.competition, d.season, d.matchday ORDER BY earned DESC, goal_diff DESC, scored DESC, team
           )::INT AS position
    FROM (SELECT DISTINCT competition, season, matchday FROM games WHERE matchday IS NOT NULL) d
    JOIN team_games g USING (competition, season)
    GROUP BY d.competition, d.season, d.matchday, g.team
),
cuts (cut, up_to) AS (
    VALUES ('matchday_1', 1), ('matchday_3', 3), ('matchday_19', 19), ('latest', 2147483647)
),
cut_games AS (
    SELECT g.* REPLACE (winner_result AS result, [0, 1, 3][strpos('LDW', winner_result)] AS points), cut
    FROM team_games g JOIN cuts ON matchday <= up_to
),
cut_totals AS (
    SELECT competition, season, cut, team, count(result) AS played, count(*) FILTER (result = 'W') AS won,
           count(*) FILTER (result = 'D') AS drawn, count(*) FILTER (result = 'L') AS lost,
           coalesce(sum(goals_for), 0)::BIGINT AS goals_for, coalesce(sum(goals_against), 0)::BIGINT AS goals_against,
           coalesce(sum(margin), 0)::BIGINT AS goal_diff, coalesce(sum(points), 0)::BIGINT AS points,
           coalesce(left(string_agg(result, '' ORDER BY game_no DESC), 5), '') AS form,
           count(*) FILTER (goals_against = 0) AS clean_sheets
    FROM (SELECT competition, season, team, unnest((SELECT list(cut) FROM cuts)) AS cut FROM team_totals)
    LEFT JOIN cut_games USING (competition, season, team, cut)
    GROUP BY ALL
),
cut_focus AS (
    SELECT competition, season, cut, opponent AS team, count(*) AS met, sum(points)::BIGINT AS taken,
           arg_min(goals_for || '-' || goals_against, game_no) FILTER (venue = 'H') AS hosting,
           arg_min(goals_for || '-' || goals_against, game_no) FILTER (venue = 'A') AS visiting
    FROM cut_games SEMI JOIN focus_teams USING (competition, team)
    GROUP BY ALL
),
cut_tables AS (
    SELECT t.* EXCLUDE (clean_sheets), round_even(won / nullif(played, 0) * 100 * 10, 0) / 10 AS win_pct,
           round_even(goals_for / nullif(played, 0) * 100, 0) / 100 AS goals_for_pg,
           round_even(goals_against / nullif(played, 0) * 100, 0) / 100 AS goals_against_pg,
           round_even(goal_diff / nullif(played, 0) * 100, 0) / 100 AS goal_diff_pg, clean_sheets,
           round_even(points / nullif(played, 0) * 100, 0) / 100 AS points_pg,
           coalesce(hosting, '') AS focus_home_score, coalesce(visiting, '') AS focus_away_score,
           coalesce(taken, 0) AS focus_points, 6 - 3 * coalesce(met, 0) AS remaining_points,
           round_even(taken / (3 * met) * 100, 0) AS pct_taken,
           row_number() OVER (
               PARTITION BY competition, season, cut ORDER BY points DESC, goal_diff DESC, goals_for DESC, team
           )::INT AS position
    FROM cut_totals t LEFT JOIN cut_focus USING (competition, season, cut, team)
),
current_games AS (
    SELECT competition, season, [coalesce(h.team, home_team), coalesce(a.team, away_team)] AS teams,
           [home_goals, away_goals] AS goals
    FROM current_versions
    LEFT JOIN team_aliases h ON h.alias_name = home_team
    LEFT JOIN team_aliases a ON a.alias_name = away_team
    WHERE status = 'FINISHED' AND home_goals + away_goals IS NOT NULL AND teams[1] <> teams[2]
),
current_standings AS (
    SELECT competition, season, team, count(*) AS played, count(*) FILTER (scored > conceded) AS won,
           count(*) FILTER (scored = conceded) AS drawn, count(*) FILTER (scored < conceded) AS lost,
           sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against, 3 * won + drawn AS points,
           row_number() OVER (
               PARTITION BY competition, season ORDER BY points DESC, goals_for - goals_against DESC, team
           )::INT AS position
    FROM (
        SELECT competition, season, unnest(teams) AS team, unnest(goals) AS scored,
               unnest(list_reverse(goals)) AS conceded
        FROM current_games
    )
    GROUP BY competition, season, team
),
match_documents AS (
    SELECT * EXCLUDE (body), try_cast(body AS JSON) -> 'matches' AS elements
    FROM match_payloads
    WHERE json_type(try_cast(body AS JSON), 'matches') = 'ARRAY'
),
match_elements AS (
    SELECT payload_id, element_no::INT AS element_no, competition, season, (e ->> 'id')::BIGINT AS match_id,
           try_cast(left(e ->> 'utcDate', 19) AS TIMESTAMP) AS kickoff, e ->> 'status' AS status,
           (e ->> 'matchday')::INT AS matchday, e ->> '$.homeTeam.shortName' AS home_team,
           e ->> '$.awayTeam.shortName' AS away_team, e ->> '$.score.winner' AS winner,
           (e ->> '$.score.fullTime.home')::INT AS home_goals, (e ->> '$.score.fullTime.away')::INT AS away_goals,
           status_filter, fetched_at
    FROM (
        SELECT * EXCLUDE (elements), unnest(elements -> '$[*]') AS e,
               unnest(range(json_array_length(elements)::BIGINT)) AS element_no
        FROM match_documents
    )
),
result_lists AS (
    SELECT payload_id, competition, season, fetched_at,
           row_number() OVER (PARTITION BY competition, season ORDER BY fetched_at DESC, payload_id DESC) AS age
    FROM match_documents
    WHERE status_filter = 'FINISHED'
),
fixture_elements AS (
    SELECT payload_id, league_id, element_no::INT AS element_no, results, (e ->> '$.fixture.id')::BIGINT AS fixture_id,
           e ->> '$.fixture.referee' AS fixture_referee, e ->> '$.fixture.date' AS fixture_date,
           e ->> '$.fixture.venue.name' AS fixture_venue_name, e ->> '$.fixture.venue.city' AS fixture_venue_city,
           e ->> '$.fixture.status.short' AS fixture_status_short,
           (e ->> '$.fixture.status.elapsed')::INT AS fixture_status_elapsed, e ->> '$.league.name' AS league_name,
           (e ->> '$.league.season')::INT AS league_season, e ->> '$.league.round' AS league_round,
           e ->> '$.teams.home.name' AS teams_home_name, e ->> '$.teams.away.name' AS teams_away_name,
           (e ->> '$.goals.home')::INT AS goals_home, (e ->> '$.goals.away')::INT AS goals_away
    FROM (
        SELECT payload_id, league_id, (document ->> 'results')::INT AS results,
               unnest(document -> '$.response[*]') AS e,
               unnest(range(json_array_length(document, 'response')::BIGINT)) AS element_no
        FROM (SELECT *, try_cast(body AS JSON) AS document FROM fixture_payloads)
    )
),
sheet_fields AS (
    SELECT unnest(['Div', 'Date', 'Time', 'HomeTeam', 'AwayTeam', 'FTHG', 'FTAG', 'FTR', 'HTHG', 'HTAG', 'HTR',
                   'Referee', 'HS', 'AS', 'HST', 'AST', 'HF', 'AF', 'HC', 'AC', 'HY', 'AY', 'HR', 'AR']) AS field
),
file_cells AS (
    SELECT file_path, line_no, place, nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '') AS cell
    FROM (
        SELECT file_path, line_no, unnest(cells) AS cell, generate_subscripts(cells, 1) AS place
        FROM (
            SELECT file_path, generate_subscripts(lines, 1) AS line_no,
                   regexp_extract_all(',' || unnest(lines), ',((?:"[^"]*")+|[^,]*)', 1) AS cells
            FROM (SELECT file_path, regexp_split_to_array(ltrim(body, chr(65279)), '\r?\n') AS lines FROM sheet_files)
        )
    )
),
header_cells AS (
    SELECT file_path, place, cell AS field FROM file_cells WHERE line_no = 1 AND cell IS NOT NULL
),
text_lines AS (
    SELECT file_path, c['Div'] AS division, c['Date'] AS match_date, c['Time'] AS match_time,
           c['HomeTeam'] AS home_team, c['AwayTeam'] AS away_team, c['FTHG'] AS fthg, c['FTAG'] AS ftag,
           c['FTR'] AS ftr, c['HTHG'] AS hthg, c['HTAG'] AS htag, c['HTR'] AS htr, c['Referee'] AS referee,
           c['HS'] AS home_shots, c['AS'] AS away_shots, c['HST'] AS home_on_target, c['AST'] AS away_on_target,
           c['HF'] AS home_fouls, c['AF'] AS away_fouls, c['HC'] AS home_corners, c['AC'] AS away_corners,
           c['HY'] AS home_yellow, c['AY'] AS away_yellow, c['HR'] AS home_red, c['AR'] AS away_red
    FROM (
        SELECT file_path, map_from_entries(list((field, cell))) AS c
        FROM file_cells JOIN header_cells USING (file_path, place) JOIN sheet_fields USING (field)
        WHERE line_no > 1 AND cell IS NOT NULL
        GROUP BY file_path, line_no
    )
),
day_first_dates AS (
    SELECT match_date AS written,
           CASE WHEN regexp_full_match(match_date, '\d\d?/\d\d?/\d\d') THEN try_strptime(match_date, '%d/%m/%y')
                WHEN regexp_full_match(match_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(match_date, '%d/%m/%Y')
           END::DATE AS day
    FROM (SELECT match_date FROM text_lines UNION SELECT match_date FROM sheet_rows)
),
typed_lines AS (
    SELECT file_path, year(strptime(left(file_path, 2), '%y'))::INT AS season, division, day AS match_date, match_time,
           home_team, away_team, try_cast(regexp_extract(COLUMNS('^ft.g$'), '^[+-]?\d+$') AS INT) AS '\0', ftr,
           try_cast(regexp_extract(COLUMNS('^ht.g$'), '^[+-]?\d+$') AS INT) AS '\0', htr, referee,
           try_cast(regexp_extract(COLUMNS('^(?:home|away)_[^t].*'), '^[+-]?\d+$') AS INT) AS '\0'
    FROM text_lines LEFT JOIN day_first_dates ON written = match_date
),
complete_sheets AS (
    SELECT file_path FROM header_cells JOIN sheet_fields USING (field) GROUP BY ALL HAVING count(*) = 24
),
numbered_lines AS (
    SELECT row_number() OVER (ORDER BY match_date, match_time, division, home_team, away_team, fthg, ftag) - 1
               AS match_no, *
    FROM typed_lines
),
line_sides AS (
    SELECT *, ['L', 'D', 'W'][sign(goals - goals_opp) + 2] AS result, [0, 1, 3][sign(goals - goals_opp) + 2] AS points
    FROM (
        SELECT *, unnest(['H', 'A']) AS venue, unnest([home_team, away_team]) AS team,
               unnest([away_team, home_team]) AS opponent, unnest([fthg, ftag]) AS goals,
               unnest([ftag, fthg]) AS goals_opp
        FROM numbered_lines
    )
),
exported_results AS (
    SELECT division, match_date, referee, venue, team, opponent, goals, goals_opp, result, points,
           goals || '-' || goals_opp AS score
    FROM line_sides SEMI JOIN complete_sheets USING (file_path)
)
