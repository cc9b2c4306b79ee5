-- needs: _claim_steps
-- Schedule rows (the order itself is checked separately).
SELECT pharmacy_code, name, mark, hospital, medicine, nextDate, total_amount, mark2, exp, standard, czDate FROM schedule
