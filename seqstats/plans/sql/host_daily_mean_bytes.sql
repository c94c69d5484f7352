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
    WHERE regexp_full_match(size_text, '[+-]?[0-9]+') AND try_cast(size_text AS BIGINT) IS NOT NULL),
timed AS (
    SELECT *, regexp_extract(line, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\]',
                             ['local', 'zsign', 'zh', 'zm']) AS t
    FROM counted),
utc AS (
    SELECT *, try_strptime(t.local, '%d/%b/%Y:%H:%M:%S')
              - (CASE WHEN t.zsign = '-' THEN -1 ELSE 1 END)
                * to_minutes(try_cast(t.zh AS INTEGER) * 60 + try_cast(t.zm AS INTEGER)) AS event_time
    FROM timed WHERE t.local <> '')
SELECT host, CAST(event_time AS DATE) AS day, count(*)::BIGINT AS n,
       sum(size)::DOUBLE / count(*) AS mean
FROM utc WHERE event_time IS NOT NULL GROUP BY host, CAST(event_time AS DATE)
