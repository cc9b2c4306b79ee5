-- Every drug line with its drug name and second identifier.
WITH iy AS (SELECT DISTINCT source_file, line_no,
                   CASE WHEN regexp_full_match(replace(c02, chr(65533), ''), '[0-9]+') THEN TRY_CAST(replace(c02, chr(65533), '') AS BIGINT) END AS densan_code,
                   CASE WHEN regexp_full_match(replace(c03, chr(65533), ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(replace(c03, chr(65533), '') AS DOUBLE) END AS amount
            FROM claim_lines WHERE c00 = 'IY')
SELECT iy.source_file, iy.line_no, iy.densan_code, iy.amount, m.drugname AS medicine, m.YJcode
FROM iy LEFT JOIN drug_master m ON m.densan_code = iy.densan_code
