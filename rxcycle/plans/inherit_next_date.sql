-- needs: _claim_steps
-- Return date of each good dispensing with inheritance.
SELECT source_file, line_no, daily, czDate, rolled, exp, nextDate FROM next_dates
