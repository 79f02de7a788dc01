WITH copies AS (
    SELECT path, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM registry_files
),
given AS (
    SELECT path, TRY_CAST(regexp_extract(line, '-?[0-9]+') AS BIGINT) AS push_id
    FROM (SELECT path, unnest(lines[2:]) AS line FROM copies WHERE lines[1] = 'push_id')
    WHERE regexp_full_match(line, ' *(-?[0-9]+(\.0)?|"-?[0-9]+(\.0)?") *')
)
SELECT push_id, bool_or(path IS NULL) AS in_registry, count(DISTINCT path) AS files
FROM (SELECT path, push_id FROM given UNION ALL SELECT NULL, push_id FROM registry)
WHERE push_id IS NOT NULL
GROUP BY push_id
