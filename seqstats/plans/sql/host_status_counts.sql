WITH entries AS (
    SELECT DISTINCT entry_id, line FROM weblog_lines),
trimmed AS (
    SELECT rtrim(line, ' ') AS l FROM entries),
wellformed AS (
    SELECT split_part(l, ' ', 1) AS host,
           CAST(regexp_extract(l, '"([^ "]+) ([^"]*) ([^ "]+)" +([0-9]{3}) +([0-9]+|-)( +"([^"]*)" +"([^"]*)")?$', 4) AS INTEGER) AS status,
           regexp_extract(l, '"([^ "]+) ([^"]*) ([^ "]+)" +([0-9]{3}) +([0-9]+|-)( +"([^"]*)" +"([^"]*)")?$', 5) AS size,
           regexp_extract(l, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) [+-][0-9]{4}\]', 1) AS local
    FROM trimmed WHERE regexp_full_match(l, '([^ ]+) +([^ ]+) +([^ ]+) +\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] +"([^ "]+) ([^"]*) ([^ "]+)" +([0-9]{3}) +([0-9]+|-)( +"([^"]*)" +"([^"]*)")?'))
SELECT host, status, count(*)::BIGINT AS n, coalesce(sum(try_cast(size AS BIGINT)), 0)::BIGINT AS total_bytes
FROM wellformed
WHERE try_strptime(local, '%d/%b/%Y:%H:%M:%S') IS NOT NULL
  AND (size = '-' OR try_cast(size AS BIGINT) IS NOT NULL)
GROUP BY host, status
