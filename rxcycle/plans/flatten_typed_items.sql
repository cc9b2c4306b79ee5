-- needs: _item_exports
-- One row per attribute of each parsed export line.
SELECT export_file, line_no, 'pharmacy_code' AS attribute, pharmacy_code_S AS s_value, NULL AS n_value FROM flat WHERE pharmacy_code_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'tableKey' AS attribute, tableKey_S AS s_value, NULL AS n_value FROM flat WHERE tableKey_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'nextDate' AS attribute, nextDate_S AS s_value, NULL AS n_value FROM flat WHERE nextDate_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'name' AS attribute, name_S AS s_value, NULL AS n_value FROM flat WHERE name_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'hospital' AS attribute, hospital_S AS s_value, NULL AS n_value FROM flat WHERE hospital_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'medicine' AS attribute, medicine_S AS s_value, NULL AS n_value FROM flat WHERE medicine_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'total_amount' AS attribute, NULL AS s_value, total_amount_N AS n_value FROM flat WHERE total_amount_N IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'expiry' AS attribute, expiry_S AS s_value, NULL AS n_value FROM flat WHERE expiry_S IS NOT NULL
UNION ALL
SELECT export_file, line_no, 'czDate' AS attribute, czDate_S AS s_value, NULL AS n_value FROM flat WHERE czDate_S IS NOT NULL
