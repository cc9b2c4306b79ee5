-- needs: _claim_steps, _supplies
-- The stock followed from one supply to the next: what is used up in between is covered.
, numbered AS (
    SELECT *, row_number() OVER w AS n, date_diff('day', czDate, lead(czDate) OVER w) AS gap
    FROM (SELECT pharmacy_code, name, medicine, czDate, max(days) AS days FROM supplies GROUP BY ALL)
    WINDOW w AS (PARTITION BY pharmacy_code, name, medicine ORDER BY czDate)
)
SELECT pharmacy_code, name, medicine, min(czDate) AS first_date, max(czDate) AS last_date, count(*) AS supplies,
       sum(gap)::BIGINT AS period_days, sum(CASE WHEN gap IS NOT NULL THEN least(stock, gap) END)::BIGINT AS covered_days,
       sum(CASE WHEN gap IS NOT NULL THEN least(stock, gap) END) / sum(gap) AS adherence
FROM (
    WITH RECURSIVE stocks AS (
        SELECT *, days::BIGINT AS stock FROM numbered WHERE n = 1
        UNION ALL
        SELECT b.*, greatest(a.stock - a.gap, 0) + b.days
        FROM stocks a JOIN numbered b ON b.pharmacy_code = a.pharmacy_code AND b.name = a.name
         AND b.medicine = a.medicine AND b.n = a.n + 1
    )
    SELECT * FROM stocks
)
GROUP BY pharmacy_code, name, medicine HAVING count(*) > 1
