-- Per pharmacy and due day: items, patients and distinct drugs in the store.
SELECT pharmacy_code, CAST(try_strptime(nextDate, '%Y/%m/%d') AS DATE) AS nextDate,
       count(*) AS items, count(DISTINCT name) AS patients, count(DISTINCT medicine) AS medicines
FROM store_items
WHERE try_strptime(nextDate, '%Y/%m/%d') IS NOT NULL
GROUP BY ALL
