-- Claim files loaded more than 31 days after the last day of their service month.
WITH files AS (
    SELECT source_file, pharmacy_code, payer, max(loaded_at) AS loaded_at,
           count(DISTINCT line_no) AS lines
    FROM claim_lines GROUP BY ALL
), dated AS (
    SELECT *, CAST(try_strptime(regexp_extract(source_file, '/(\d{4}-\d{2})/', 1), '%Y-%m') AS DATE) AS service_month
    FROM files
)
SELECT source_file, pharmacy_code, payer, service_month, loaded_at,
       CAST(date_diff('day', last_day(service_month), CAST(loaded_at AS DATE)) AS INTEGER) AS days_late, lines
FROM dated
WHERE date_diff('day', last_day(service_month), CAST(loaded_at AS DATE)) > 31
