-- The store after a typed-attribute CSV round trip.
SELECT tableKey, nextDate, pharmacy_code, name, hospital, medicine, total_amount, expiry, czDate FROM store_items
