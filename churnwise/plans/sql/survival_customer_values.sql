-- Expected months and value of staying customers, from the retention curve of their contract.
-- key: customerID
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cust AS (
  SELECT customerID, coalesce(lower(trim(Contract, ws.c)), '(none)') AS contract, tenure,
         CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS charge, lower(trim(Churn, ws.c)) AS label
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers), ws WHERE tenure IS NOT NULL
), known AS (
  SELECT *, label IN ('yes', 'y', 'true', '1') AS gone FROM cust WHERE label IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')
), steps AS (
  SELECT contract, tenure, count(*) FILTER (WHERE gone) AS gone,
         sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC) AS at_risk
  FROM known GROUP BY contract, tenure
), curve AS (
  SELECT contract, tenure, product(1 - gone / at_risk::DOUBLE) OVER (PARTITION BY contract ORDER BY tenure) AS survival FROM steps
), ahead AS (
  SELECT c.contract, c.tenure, m, arg_max(f.survival, f.tenure) AS survival
  FROM curve c, range(1, 13) AS months(m), curve f WHERE f.contract = c.contract AND f.tenure <= c.tenure + m
  GROUP BY c.contract, c.tenure, m
), expected AS (
  SELECT contract, tenure, sum(survival) AS months FROM ahead GROUP BY contract, tenure
)
SELECT k.customerID, nullif(k.contract, '(none)') AS contract, k.tenure, c.survival, e.months / c.survival AS expected_months,
       k.charge * e.months / c.survival AS expected_value
FROM known k JOIN curve c USING (contract, tenure) JOIN expected e USING (contract, tenure)
WHERE NOT k.gone
