-- Claim number of each line at or after its file's first RE.
WITH lines AS (SELECT DISTINCT source_file, line_no, c00 FROM claim_lines),
c AS (SELECT source_file, line_no,
             sum(CASE WHEN c00 = 'RE' THEN 1 ELSE 0 END) OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS claim_no
      FROM lines)
SELECT source_file, line_no, CAST(claim_no AS BIGINT) AS claim_no FROM c WHERE claim_no > 0
