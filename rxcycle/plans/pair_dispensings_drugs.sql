-- needs: _claim_steps
-- Every dispensing and drug line of the same prescription.
SELECT c.source_file, c.line_no AS cz_line, i.line_no AS iy_line
FROM rx c JOIN rx i ON i.source_file = c.source_file AND i.rx_line = c.rx_line
WHERE c.c00 = 'CZ' AND i.c00 = 'IY'
