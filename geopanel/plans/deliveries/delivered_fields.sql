-- uses: delivered_lines
-- Every field of every well-formed data line, under its header and read as a number.
WITH named AS (
    SELECT d.* EXCLUDE (fields), lower(unnest(h.fields)) AS header, unnest(d.fields) AS field,
           generate_subscripts(d.fields, 1) AS field_number
    FROM delivered_lines d
    JOIN delivered_lines h ON h.file_id = d.file_id AND h.line_number = 1
    WHERE d.line_number > 1 AND len(d.fields) = len(h.fields)
), checked AS (
    SELECT *, CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                   THEN trim(field) END AS digits
    FROM named
)
SELECT * EXCLUDE (digits),
       TRY_CAST(trunc(TRY_CAST(digits AS DECIMAL(38, 18))) AS BIGINT) AS whole,
       CASE WHEN isfinite(TRY_CAST(digits AS DOUBLE)) THEN TRY_CAST(digits AS DOUBLE) END AS amount
FROM checked
