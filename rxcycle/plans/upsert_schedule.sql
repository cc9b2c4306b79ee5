-- needs: _item_exports
-- The store after merging the exported items, the last line per key winning.
, loaded AS (
    SELECT tableKey_S AS tableKey, nextDate_S AS nextDate, pharmacy_code_S AS pharmacy_code,
           name_S AS name, hospital_S AS hospital, medicine_S AS medicine,
           TRY_CAST(total_amount_N AS DECIMAL(18, 2)) AS total_amount, expiry_S AS expiry, czDate_S AS czDate
    FROM flat
    QUALIFY row_number() OVER (PARTITION BY pharmacy_code_S, tableKey_S, nextDate_S
                               ORDER BY export_file DESC, line_no DESC) = 1
)
SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate
FROM store_items s
WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.pharmacy_code = s.pharmacy_code
                  AND l.tableKey = s.tableKey AND l.nextDate = s.nextDate)
UNION ALL
SELECT * FROM loaded
