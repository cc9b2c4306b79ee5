-- Distinct claim lines with U+FFFD removed.
SELECT DISTINCT source_file, pharmacy_code, payer, line_no, c00, replace(c01, chr(65533), '') AS c01, replace(c02, chr(65533), '') AS c02, replace(c03, chr(65533), '') AS c03, replace(c04, chr(65533), '') AS c04, replace(c05, chr(65533), '') AS c05, replace(c06, chr(65533), '') AS c06, replace(c07, chr(65533), '') AS c07, replace(c08, chr(65533), '') AS c08, replace(c09, chr(65533), '') AS c09, replace(c10, chr(65533), '') AS c10, replace(c11, chr(65533), '') AS c11, replace(c12, chr(65533), '') AS c12, replace(rest, chr(65533), '') AS rest FROM claim_lines
