-- History rows with their store attributes and the first reason they cannot be keyed.
WITH firsts AS (
    SELECT pharmacy_code, min(CAST(try_strptime(czDate, '%Y/%m/%d') AS DATE)) AS first_day FROM schedule_history GROUP BY pharmacy_code
),
keyed AS (
    SELECT h.row_no, h.pharmacy_code, h.name, h.hospital, h.medicine,
           coalesce(CAST(try_strptime(h.czDate, '%Y/%m/%d') AS DATE), f.first_day) AS cz,
           CAST(try_strptime(h.nextDate, '%Y/%m/%d') AS DATE) AS next_day, CAST(try_strptime(h.exp, '%Y/%m/%d') AS DATE) AS exp_day, h.total_amount AS amount
    FROM schedule_history h LEFT JOIN firsts f USING (pharmacy_code)
),
history_keys AS (
    SELECT row_no, pharmacy_code, name, hospital, medicine,
           strftime(cz, '%Y/%m/%d') || name || hospital || medicine || printf('%.2f', amount) AS tableKey,
           strftime(next_day, '%Y/%m/%d') AS nextDate,
           CAST(printf('%.2f', amount) AS DECIMAL(18, 2)) AS total_amount,
           strftime(exp_day, '%Y/%m/%d') AS expiry, strftime(cz, '%Y/%m/%d') AS czDate,
           CASE WHEN name IS NULL THEN 'name' WHEN hospital IS NULL THEN 'hospital'
                WHEN medicine IS NULL THEN 'medicine' WHEN amount IS NULL THEN 'total_amount'
                WHEN next_day IS NULL THEN 'nextDate' WHEN exp_day IS NULL THEN 'exp'
                WHEN cz IS NULL THEN 'czDate' END AS reason
    FROM keyed
),
loaded AS (
    SELECT * FROM history_keys WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY pharmacy_code, tableKey, nextDate ORDER BY row_no DESC) = 1
),
new_store AS (
    SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate FROM store_items s
    WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.pharmacy_code = s.pharmacy_code
                      AND l.tableKey = s.tableKey AND l.nextDate = s.nextDate)
    UNION ALL
    SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate FROM loaded
)
