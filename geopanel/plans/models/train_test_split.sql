-- uses: mobility_features
SELECT country, report_date, confirmed_change::DOUBLE AS label,
       [mobility, mobility_week, mobility_month] AS features, h % 5 = 0 AS is_test,
       CASE WHEN h % 5 <> 0 THEN (h % 3)::INT END AS fold
FROM (
    SELECT *, ('0x' || left(md5('123456:' || country || ':' || report_date), 8))::BIGINT AS h
    FROM mobility_features
)
WHERE confirmed_change >= 0
