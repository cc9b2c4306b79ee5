-- needs: _claim_steps
-- Claim lines, schedule rows and store items.
SELECT 'claim_lines' AS stage, (SELECT count(*) FROM (SELECT DISTINCT source_file, line_no FROM claim_lines)) AS n
UNION ALL SELECT 'schedule', (SELECT count(*) FROM schedule)
UNION ALL SELECT 'store', (SELECT count(*) FROM store_items)
