WITH entries AS (
    SELECT entry_id, any_value(server) AS server, any_value(received_at) AS received_at,
           any_value(line) AS line
    FROM weblog_lines GROUP BY entry_id),
fields AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END AS f
    FROM entries),
parts AS (
    SELECT *, f[1] AS host, f[-1] AS size_text FROM fields),
counted AS (
    SELECT *, try_cast(size_text AS BIGINT) AS size FROM parts
    WHERE regexp_full_match(size_text, '[+-]?[0-9]+') AND try_cast(size_text AS BIGINT) IS NOT NULL)
SELECT entry_id, host, size_text FROM parts
