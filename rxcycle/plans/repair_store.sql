-- needs: _claim_steps
-- The store with moved due dates replaced by the schedule's earliest, one item for each key.
, keyed AS (
    SELECT DISTINCT pharmacy_code, nextDate AS due, exp,
           strftime(czDate, '%Y/%m/%d') || name || hospital || medicine || printf('%.2f', total_amount) AS tableKey
    FROM schedule
),
earliest AS (
    SELECT pharmacy_code, tableKey, due, max(exp) AS exp FROM keyed
    WHERE tableKey IS NOT NULL GROUP BY pharmacy_code, tableKey, due
    QUALIFY row_number() OVER (PARTITION BY pharmacy_code, tableKey ORDER BY due) = 1
),
current AS (
    SELECT DISTINCT i.pharmacy_code, i.tableKey, i.nextDate
    FROM store_items i JOIN keyed k ON k.pharmacy_code = i.pharmacy_code AND k.tableKey = i.tableKey
     AND strftime(k.due, '%Y/%m/%d') = i.nextDate
),
placed AS (
    SELECT i.*, e.due IS NULL OR c.nextDate IS NOT NULL AS stays, e.due, e.exp AS new_exp
    FROM store_items i LEFT JOIN earliest e USING (pharmacy_code, tableKey)
    LEFT JOIN current c ON c.pharmacy_code = i.pharmacy_code AND c.tableKey = i.tableKey AND c.nextDate = i.nextDate
),
moved AS (
    SELECT *, CASE WHEN stays THEN nextDate ELSE strftime(due, '%Y/%m/%d') END AS new_date FROM placed
    QUALIFY row_number() OVER (PARTITION BY pharmacy_code, tableKey, new_date ORDER BY stays DESC, nextDate DESC) = 1
)
SELECT tableKey, new_date AS nextDate, pharmacy_code, name, hospital, medicine, total_amount,
       CASE WHEN stays THEN expiry ELSE strftime(new_exp, '%Y/%m/%d') END AS expiry, czDate
FROM moved
