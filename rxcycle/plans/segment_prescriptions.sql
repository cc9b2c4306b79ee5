-- Claim and prescription numbers of each line inside a prescription.
WITH lines AS (SELECT DISTINCT source_file, line_no, c00 FROM claim_lines),
c AS (SELECT source_file, line_no, c00,
             sum(CASE WHEN c00 = 'RE' THEN 1 ELSE 0 END) OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS claim_no
      FROM lines),
r AS (SELECT source_file, line_no, claim_no,
             sum(CASE WHEN c00 = 'SH' THEN 1 ELSE 0 END) OVER (PARTITION BY source_file, claim_no ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS rx_no
      FROM c WHERE claim_no > 0)
SELECT source_file, line_no, CAST(claim_no AS BIGINT) AS claim_no, CAST(rx_no AS BIGINT) AS rx_no FROM r WHERE rx_no > 0
