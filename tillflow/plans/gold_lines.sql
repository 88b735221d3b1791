-- The typed data lines of gold's finished files.
WITH lines AS (
    SELECT file_path, modified_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(file_text, '\r?\n') AS texts FROM gold_files)
    WHERE file_path SIMILAR TO 'data/gold/daily_key_metrics_[^/]*/part-[^/]*\.csv'
)
SELECT try_cast(split_part(line, ',', 1) AS DATE) AS date,
       try_cast(split_part(line, ',', 2) AS BIGINT) AS orders_count,
       CASE WHEN split_part(line, ',', 3) SIMILAR TO '[-+.eE0-9 ]+'
            THEN try_cast(split_part(line, ',', 3) AS DOUBLE) END AS revenue_usd,
       file_path, modified_at, line_no
FROM lines
WHERE line_no > 1 AND split_part(line, ',', 1) SIMILAR TO '\d{4}-\d\d-\d\d' AND date IS NOT NULL
