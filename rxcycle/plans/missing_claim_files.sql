-- Months, from a pharmacy's first to the latest of all, without a claim file to one of both payers.
WITH files AS (
    SELECT DISTINCT pharmacy_code, payer, split_part(source_file, '/', 2) AS service_month
    FROM claim_lines WHERE regexp_full_match(split_part(source_file, '/', 2), '\d{4}-(0[1-9]|1[0-2])')
), firsts AS (
    SELECT pharmacy_code, min(service_month) AS first_month FROM files GROUP BY ALL
), months AS (
    SELECT strftime(unnest(generate_series(
        (SELECT CAST(min(service_month) || '-01' AS DATE) FROM files),
        (SELECT CAST(max(service_month) || '-01' AS DATE) FROM files), INTERVAL 1 MONTH)), '%Y-%m') AS service_month
)
SELECT pharmacy_code, service_month, payer
FROM firsts JOIN months ON service_month >= first_month, (VALUES ('tokyo'), ('national')) AS p(payer)
EXCEPT SELECT pharmacy_code, service_month, payer FROM files
