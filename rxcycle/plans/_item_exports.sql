-- Exported items parsed into attribute columns.
WITH flat AS (
SELECT export_file, line_no,
       coalesce(nullif(regexp_extract(body, '''pharmacy_code'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''pharmacy_code'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''pharmacy_code'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS pharmacy_code_S,
       coalesce(nullif(regexp_extract(body, '''tableKey'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''tableKey'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''tableKey'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS tableKey_S,
       coalesce(nullif(regexp_extract(body, '''nextDate'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''nextDate'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''nextDate'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS nextDate_S,
       coalesce(nullif(regexp_extract(body, '''name'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''name'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''name'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS name_S,
       coalesce(nullif(regexp_extract(body, '''hospital'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''hospital'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''hospital'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS hospital_S,
       coalesce(nullif(regexp_extract(body, '''medicine'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''medicine'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''medicine'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS medicine_S,
       coalesce(nullif(regexp_extract(body, '''total_amount'': {''N'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''total_amount'': {''N'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''total_amount'': {''N'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS total_amount_N,
       coalesce(nullif(regexp_extract(body, '''expiry'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''expiry'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''expiry'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS expiry_S,
       coalesce(nullif(regexp_extract(body, '''czDate'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 1), ''), nullif(regexp_extract(body, '''czDate'': {''S'': (?:''([^'']*)''|"([^"]*)")}', 2), ''), CASE WHEN regexp_matches(body, '''czDate'': {''S'': (?:''([^'']*)''|"([^"]*)")}') THEN '' END) AS czDate_S
FROM item_exports WHERE regexp_full_match(body, '\{.*\}')
)
