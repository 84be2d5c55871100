-- uses: delivered_lines
WITH counted AS (
    SELECT h.file_id, len(h.fields)::INT AS width,
           count(*) FILTER (len(d.fields) = len(h.fields)) AS good,
           count(*) FILTER (len(d.fields) < len(h.fields)) AS fewer,
           count(*) FILTER (len(d.fields) > len(h.fields)) AS more
    FROM delivered_lines h
    LEFT JOIN delivered_lines d ON d.file_id = h.file_id AND d.line_number > 1
    WHERE h.line_number = 1
    GROUP BY ALL
)
SELECT file_id, feed, file_name,
       row_number() OVER (
           PARTITION BY feed, file_name ORDER BY received_at DESC, file_id DESC) = 1 AS is_newest,
       coalesce(width, 0) AS n_columns, coalesce(good, 0) AS good_lines,
       coalesce(fewer, 0) AS short_lines, coalesce(more, 0) AS long_lines
FROM feed_files LEFT JOIN counted USING (file_id)
