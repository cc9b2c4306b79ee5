-- The emptied store.
SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate FROM store_items WHERE false
