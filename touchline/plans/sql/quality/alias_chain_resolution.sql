WITH RECURSIVE walks (alias_name, name, seen) AS (
    SELECT alias_name, alias_name, []::VARCHAR[] FROM team_aliases
    UNION ALL
    SELECT w.alias_name, a.team, list_append(w.seen, w.name)
    FROM walks w JOIN team_aliases a ON a.alias_name = w.name AND a.team <> w.name
    WHERE NOT list_contains(w.seen, w.name)
), ends AS (
    SELECT alias_name, arg_max(name, len(seen)) AS name, max(len(seen))::INT AS steps,
           bool_or(list_contains(seen, name)) AS in_loop
    FROM walks
    GROUP BY alias_name
)
SELECT alias_name, if(in_loop, NULL, name) AS final_team, if(in_loop, NULL, steps) AS hops, in_loop FROM ends
