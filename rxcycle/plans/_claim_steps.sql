-- Steps from claim lines to refill schedule rows, stated directly over whole files:
-- file-wide running windows for claims and prescriptions, a brute-force
-- search for the first open day, and the first daily dispensing per claim
-- and day as the anchor for non-daily ones.
WITH lines AS (
    SELECT DISTINCT source_file, line_no, pharmacy_code, payer, c00,
           replace(c02, chr(65533), '') AS c02, replace(c03, chr(65533), '') AS c03,
           replace(c04, chr(65533), '') AS c04, replace(c05, chr(65533), '') AS c05,
           replace(c12, chr(65533), '') AS c12
    FROM claim_lines
),
heads AS (
    SELECT *,
           max(CASE WHEN c00 = 'RE' THEN line_no END) OVER w AS claim_line,
           max(CASE WHEN c00 = 'SH' THEN line_no END) OVER w AS rx_line
    FROM lines
    WINDOW w AS (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING)
),
rx AS (
    SELECT h.*, re.c04 AS name, re.c12 AS hospital, sh.c02 AS form
    FROM heads h
    JOIN lines re ON re.source_file = h.source_file AND re.line_no = h.claim_line
    JOIN lines sh ON sh.source_file = h.source_file AND sh.line_no = h.rx_line
    WHERE h.rx_line > h.claim_line AND h.c00 IN ('CZ', 'IY')
),
cz AS (
    SELECT source_file, line_no, pharmacy_code, payer, claim_line, rx_line, name, hospital, form,
           c03 AS cz_text, c05 AS days_text,
           coalesce(form IN ('1', '3'), false) AS daily,
           CASE WHEN regexp_full_match(c03, '[0-9]{7}') AND substr(c03, 1, 1) IN ('2', '3', '4', '5')
                THEN CAST(try_strptime(
                    CAST(CAST(substr(c03, 2, 2) AS INTEGER)
                         + CASE substr(c03, 1, 1) WHEN '2' THEN 1911 WHEN '3' THEN 1925
                                                  WHEN '4' THEN 1988 ELSE 2018 END AS VARCHAR)
                    || '-' || substr(c03, 4, 2) || '-' || substr(c03, 6, 2), '%Y-%m-%d') AS DATE)
           END AS czDate,
           CASE WHEN regexp_full_match(c05, '[0-9]+') THEN TRY_CAST(c05 AS INTEGER) END AS days
    FROM rx WHERE c00 = 'CZ'
),
good AS (
    SELECT *, CAST(czDate + days AS DATE) AS due FROM cz
    WHERE czDate IS NOT NULL AND days IS NOT NULL
),
closed AS (
    SELECT DISTINCT CAST(coalesce(try_strptime(hdate, '%Y-%m-%d'), try_strptime(hdate, '%Y/%m/%d')) AS DATE) AS d
    FROM holidays
),
rolled AS (
    SELECT g.source_file, g.line_no, min(CAST(g.due + CAST(r.k AS INTEGER) AS DATE)) AS rolled
    FROM good g, range(0, 60) r(k)
    WHERE dayofweek(CAST(g.due + CAST(r.k AS INTEGER) AS DATE)) <> 0
      AND CAST(g.due + CAST(r.k AS INTEGER) AS DATE) NOT IN (SELECT d FROM closed WHERE d IS NOT NULL)
    GROUP BY g.source_file, g.line_no
),
dated AS (
    SELECT g.*, r.rolled, CAST(r.rolled + 14 AS DATE) AS exp
    FROM good g JOIN rolled r USING (source_file, line_no)
),
anchors AS (
    SELECT source_file, claim_line, czDate, min(line_no) AS a_line, arg_min(rolled, line_no) AS a_rolled
    FROM dated WHERE daily GROUP BY source_file, claim_line, czDate
),
next_dates AS (
    SELECT d.*,
           CASE WHEN d.daily THEN d.rolled
                WHEN a.a_line < d.line_no THEN a.a_rolled
                ELSE d.rolled END AS nextDate
    FROM dated d LEFT JOIN anchors a USING (source_file, claim_line, czDate)
),
iy AS (
    SELECT source_file, line_no, rx_line,
           CASE WHEN regexp_full_match(c02, '[0-9]+') THEN TRY_CAST(c02 AS BIGINT) END AS densan_code,
           CASE WHEN regexp_full_match(c03, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN TRY_CAST(c03 AS DOUBLE) END AS amount
    FROM rx WHERE c00 = 'IY'
),
schedule AS (
SELECT n.pharmacy_code, n.name, '' AS mark, n.hospital, m.drugname AS medicine, n.nextDate,
       CASE WHEN n.daily THEN n.days * i.amount ELSE i.amount END AS total_amount,
       '' AS mark2, n.exp, '' AS standard, n.czDate, n.payer
FROM next_dates n
JOIN iy i ON i.source_file = n.source_file AND i.rx_line = n.rx_line
LEFT JOIN drug_master m ON m.densan_code = i.densan_code
)
