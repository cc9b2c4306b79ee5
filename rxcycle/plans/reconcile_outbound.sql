-- needs: _claim_steps
-- Claimed and issued quantities side by side; a slip counts as often as in the export with most of it.
, claims AS (
    SELECT pharmacy_code, czDate, medicine, sum(coalesce(total_amount, 0)) AS claimed
    FROM schedule WHERE medicine IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_file, pharmacy_code, c00, czDate, c02, standard, total_amount,
                                 medicine, YJcode ORDER BY line_no) AS copy
    FROM outbound_stock WHERE c02 = '出庫'
),
slips AS (
    SELECT DISTINCT pharmacy_code, c00, czDate, c02, standard, total_amount, medicine, YJcode, copy FROM numbered
),
issues AS (
    SELECT pharmacy_code, CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE) AS czDate, medicine,
           sum(coalesce(total_amount, 0)) AS issued
    FROM slips WHERE medicine IS NOT NULL AND try_strptime(czDate, '%Y/%m/%d') IS NOT NULL GROUP BY ALL
)
SELECT pharmacy_code, czDate, medicine, claimed, issued,
       CASE WHEN issued IS NULL THEN 'unissued' WHEN claimed IS NULL THEN 'unclaimed'
            WHEN abs(claimed - issued) < 0.005 THEN 'equal' ELSE 'different' END AS status
FROM claims FULL JOIN issues USING (pharmacy_code, czDate, medicine)
