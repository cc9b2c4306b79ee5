-- needs: _claim_steps
-- Quantity of each pair whose days are a whole number.
SELECT c.source_file, c.line_no AS cz_line, i.line_no AS iy_line, c.form,
       CASE WHEN c.daily THEN c.days * i.amount ELSE i.amount END AS total_amount
FROM cz c JOIN iy i ON i.source_file = c.source_file AND i.rx_line = c.rx_line
WHERE c.days IS NOT NULL
