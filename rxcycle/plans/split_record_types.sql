-- The four used record types with fields named and typed, U+FFFD removed.
SELECT source_file, line_no, c00 AS record,
       CASE WHEN c00 = 'RE' THEN c01 END AS claim_id, CASE WHEN c00 = 'RE' THEN c04 END AS name,
       CASE WHEN c00 = 'RE' THEN c12 END AS hospital, CASE WHEN c00 = 'SH' THEN c02 END AS form,
       CASE WHEN c00 = 'CZ' THEN c02 END AS rx_date, CASE WHEN c00 = 'CZ' THEN c03 END AS cz_date,
       CASE WHEN c00 = 'CZ' AND regexp_full_match(c05, '[0-9]+') THEN TRY_CAST(c05 AS INTEGER) END AS days,
       CASE WHEN c00 = 'IY' AND regexp_full_match(c02, '[0-9]+') THEN TRY_CAST(c02 AS BIGINT) END AS drug_code,
       CASE WHEN c00 = 'IY' AND regexp_full_match(c03, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(c03 AS DOUBLE) END AS amount
FROM (SELECT DISTINCT source_file, line_no, c00,
             replace(c01, chr(65533), '') AS c01, replace(c02, chr(65533), '') AS c02, replace(c03, chr(65533), '') AS c03,
             replace(c04, chr(65533), '') AS c04, replace(c05, chr(65533), '') AS c05, replace(c12, chr(65533), '') AS c12
      FROM claim_lines)
WHERE c00 IN ('RE', 'SH', 'CZ', 'IY')
