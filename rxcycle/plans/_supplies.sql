-- Supplies of daily medicines: schedule rows of the daily dosage forms with their days.
WITH supplies AS (
    SELECT n.pharmacy_code, n.name, m.drugname AS medicine, n.hospital, n.czDate, n.days
    FROM next_dates n
    JOIN iy i ON i.source_file = n.source_file AND i.rx_line = n.rx_line
    JOIN drug_master m ON m.densan_code = i.densan_code
    WHERE n.daily AND n.days >= 1 AND n.name IS NOT NULL AND m.drugname IS NOT NULL
)
