-- needs: _claim_steps
-- Schedule rows of both feeds, tagged with the feed of their file.
SELECT pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate, payer FROM schedule
