-- The fields of every line with content. Line 1 is the header.
WITH files AS (
    SELECT *,
           1 = row_number() OVER (
               PARTITION BY feed, file_name ORDER BY received_at DESC, file_id DESC) AS is_newest,
           [l FOR l IN regexp_split_to_array(csv_text, '\r?\n') IF trim(l, ' ') <> ''] AS lines
    FROM feed_files
), numbered AS (
    SELECT file_id, feed, file_name, is_newest, unnest(lines) AS line,
           generate_subscripts(lines, 1) AS line_number
    FROM files
)
SELECT * EXCLUDE (line),
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
           lambda f: nullif(
               if(f LIKE '"%',
                  replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                  || regexp_replace(f, '^"(?:[^"]|"")*"?', ''),
                  f),
               '')) AS fields
FROM numbered
