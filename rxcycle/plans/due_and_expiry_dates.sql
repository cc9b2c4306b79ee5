-- needs: _claim_steps
-- Due, rolled and expiry dates of each good dispensing.
SELECT source_file, line_no, czDate, days, due, rolled, exp FROM dated
