-- Drug lines with a missing, unreadable or unknown code.
WITH iy AS (SELECT DISTINCT source_file, line_no, pharmacy_code, c02 FROM claim_lines WHERE c00 = 'IY'),
unmatched AS (SELECT * FROM iy WHERE NOT EXISTS (
    SELECT 1 FROM drug_master m WHERE regexp_full_match(iy.c02, '[0-9]+') AND m.densan_code = TRY_CAST(iy.c02 AS BIGINT)))
SELECT count(*) AS n FROM unmatched
