WITH seqs AS (SELECT record_id AS rec, CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS items FROM item_lines),
positions AS (
    SELECT rec, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM seqs),
nexts AS (
    SELECT *, lead(pos) OVER (PARTITION BY rec, item ORDER BY pos) AS nxt FROM positions),
pairs AS (
    SELECT a.rec, a.pos, b.pos AS npos, a.item, b.item AS neighbor
    FROM nexts a JOIN positions b
      ON a.rec = b.rec AND b.pos > a.pos AND b.pos < coalesce(a.nxt, 2147483647)),
counts AS (
    SELECT item, neighbor, count(*)::BIGINT AS n FROM pairs GROUP BY item, neighbor),
totals AS (
    SELECT item, sum(n)::BIGINT AS total FROM counts GROUP BY item)
SELECT item, total FROM totals
