WITH entries AS (
    SELECT DISTINCT entry_id, server, received_at, line FROM weblog_lines),
trimmed AS (
    SELECT *, rtrim(line, ' ') AS l FROM entries),
wellformed AS (
    SELECT entry_id, server, received_at,
           split_part(l, ' ', 1) AS host,
           regexp_extract(l, '\[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\]', ['local', 'zsign', 'zh', 'zm']) AS t,
           regexp_extract(l, '"([^ "]+) ([^"]*) ([^ "]+)" +([0-9]{3}) +([0-9]+|-)( +"([^"]*)" +"([^"]*)")?$', ['method', 'path', 'protocol', 'status', 'size', 'tail', 'referer', 'agent']) AS r
    FROM trimmed WHERE regexp_full_match(l, '([^ ]+) +([^ ]+) +([^ ]+) +\[([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}) ([+-])([0-9]{2})([0-9]{2})\] +"([^ "]+) ([^"]*) ([^ "]+)" +([0-9]{3}) +([0-9]+|-)( +"([^"]*)" +"([^"]*)")?')),
typed AS (
    SELECT entry_id, server, received_at, host,
           try_strptime(t.local, '%d/%b/%Y:%H:%M:%S')
             - (CASE WHEN t.zsign = '-' THEN -1 ELSE 1 END)
               * to_minutes(CAST(t.zh AS INTEGER) * 60 + CAST(t.zm AS INTEGER)) AS event_time,
           r.method, r.path, CAST(r.status AS INTEGER) AS status,
           r.size, try_cast(r.size AS BIGINT) AS bytes,
           CASE WHEN r.tail <> '' THEN r.referer END AS referer,
           CASE WHEN r.tail <> '' THEN r.agent END AS agent
    FROM wellformed)
SELECT entry_id, server, received_at, host, event_time, method, path, status, bytes, referer, agent
FROM typed
WHERE event_time IS NOT NULL AND (size = '-' OR bytes IS NOT NULL)
