-- Patient, hospital and form copied down, text as delivered.
WITH lines AS (SELECT DISTINCT source_file, line_no, c00, c02, c04, c12 FROM claim_lines),
h AS (SELECT *, max(CASE WHEN c00 = 'RE' THEN line_no END) OVER w AS claim_line,
                max(CASE WHEN c00 = 'SH' THEN line_no END) OVER w AS rx_line
      FROM lines WINDOW w AS (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING))
SELECT h.source_file, h.line_no, h.c00 AS record, re.c04 AS name, re.c12 AS hospital, sh.c02 AS form
FROM h JOIN lines re ON re.source_file = h.source_file AND re.line_no = h.claim_line
       JOIN lines sh ON sh.source_file = h.source_file AND sh.line_no = h.rx_line
WHERE h.rx_line > h.claim_line AND h.c00 IN ('CZ', 'IY')
