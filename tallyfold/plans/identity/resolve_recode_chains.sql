WITH RECURSIVE moves AS (FROM recode_rules WHERE new_value <> old_value),
walks AS (
    SELECT column_name, old_value, [old_value] AS path, false AS loops FROM recode_rules
    UNION ALL
    SELECT w.column_name, w.old_value, list_append(path, new_value), list_contains(path, new_value)
    FROM walks w JOIN moves m ON m.column_name = w.column_name AND m.old_value = path[-1]
    WHERE NOT loops
)
SELECT column_name, old_value, if(loops, NULL, path[-1]) AS final_value,
       if(loops, NULL, len(path) - 1)::INT AS hops, loops
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY column_name, old_value)
