WITH s AS (SELECT unnest(CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END) AS item FROM item_lines)
SELECT item, count(*)::BIGINT AS n FROM s GROUP BY item
