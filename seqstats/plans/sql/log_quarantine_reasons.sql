WITH rejected AS (
    SELECT DISTINCT entry_id, server, received_at::DATE AS day, rtrim(line, ' ') AS l
    FROM weblog_lines
    WHERE entry_id NOT IN (SELECT entry_id FROM ({log_parse_quarantine}))),
timed AS (
    SELECT *, regexp_extract(regexp_extract(l, '^[^ ]+ +[^ ]+ +[^ ]+ +(.*)$', 1, 's'),
                             '^\[([^ ]* [^ ]*)\]( +(.*))?$', ['stamp', 'gap', 'tail'], 's') AS t
    FROM rejected),
requested AS (
    SELECT *, regexp_extract(t.tail, '^"[^ "]+ [^"]* [^ "]+"( +(.*))?$', ['gap', 'tail'], 's') AS q
    FROM timed),
parts AS (
    SELECT *, split_part(q.tail, ' ', 1) AS status,
           split_part(ltrim(substr(q.tail, length(split_part(q.tail, ' ', 1)) + 1), ' '), ' ', 1) AS size
    FROM requested)
SELECT server, day,
       CASE WHEN l = '' THEN 'empty'
            WHEN l LIKE ' %' THEN 'host'
            WHEN NOT regexp_matches(l, '^[^ ]+ +[^ ]') THEN 'ident'
            WHEN NOT regexp_matches(l, '^[^ ]+ +[^ ]+ +[^ ]') THEN 'user'
            WHEN NOT regexp_full_match(t.stamp, '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              OR try_strptime(split_part(t.stamp, ' ', 1), '%d/%b/%Y:%H:%M:%S') IS NULL THEN 'time'
            WHEN NOT regexp_matches(t.tail, '^"[^ "]+ [^"]* [^ "]+"( |$)') THEN 'request'
            WHEN NOT regexp_full_match(status, '[0-9]{3}') THEN 'status'
            WHEN size <> '-' AND (NOT regexp_full_match(size, '[0-9]+') OR try_cast(size AS BIGINT) IS NULL) THEN 'size'
            ELSE 'rest' END AS reason,
       count(*) AS n
FROM parts GROUP BY ALL
