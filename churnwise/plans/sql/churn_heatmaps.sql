-- Churn percentage per observed pair of three two-way tables (strict Yes/No label).
-- key: matrix, row_level, col_level
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cust AS (
  SELECT s.customerID, trim(s.gender, ws.c) AS gender, s.SeniorCitizen, trim(s.Partner, ws.c) AS Partner,
         trim(s.Dependents, ws.c) AS Dependents, s.tenure, trim(s.PhoneService, ws.c) AS PhoneService,
         trim(s.MultipleLines, ws.c) AS MultipleLines, trim(s.InternetService, ws.c) AS InternetService,
         trim(s.OnlineSecurity, ws.c) AS OnlineSecurity, trim(s.OnlineBackup, ws.c) AS OnlineBackup,
         trim(s.DeviceProtection, ws.c) AS DeviceProtection, trim(s.TechSupport, ws.c) AS TechSupport,
         trim(s.StreamingTV, ws.c) AS StreamingTV, trim(s.StreamingMovies, ws.c) AS StreamingMovies,
         trim(s.Contract, ws.c) AS Contract, trim(s.PaperlessBilling, ws.c) AS PaperlessBilling,
         trim(s.PaymentMethod, ws.c) AS PaymentMethod,
         CASE WHEN isnan(s.MonthlyCharges) THEN NULL ELSE s.MonthlyCharges END AS MonthlyCharges,
         trim(s.TotalCharges, ws.c) AS TotalCharges, trim(s.Churn, ws.c) AS Churn,
         CASE WHEN lower(trim(s.Churn, ws.c)) IN ('yes', 'y', 'true', '1') THEN 1
              WHEN lower(trim(s.Churn, ws.c)) IN ('no', 'n', 'false', '0') THEN 0 END AS lbl
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s, ws
), lab AS (
  SELECT *, CASE WHEN Churn = 'Yes' THEN 1 WHEN Churn = 'No' THEN 0 END AS y,
         CASE WHEN tenure >= 0 AND tenure <= 12 THEN '0-12' WHEN tenure > 12 AND tenure <= 24 THEN '13-24'
              WHEN tenure > 24 AND tenure <= 48 THEN '25-48' WHEN tenure > 48 AND tenure <= 72 THEN '49-72' END AS tbin,
         CASE WHEN MonthlyCharges >= 0 AND MonthlyCharges <= 35 THEN '0-35'
              WHEN MonthlyCharges > 35 AND MonthlyCharges <= 70 THEN '35-70'
              WHEN MonthlyCharges > 70 AND MonthlyCharges <= 100 THEN '70-100'
              WHEN MonthlyCharges > 100 THEN '100+' END AS mbin
  FROM cust
), pairs AS (
  SELECT 'contract_payment' AS matrix, Contract AS row_level, PaymentMethod AS col_level, y FROM lab
  UNION ALL SELECT 'internet_contract', InternetService, Contract, y FROM lab
  UNION ALL SELECT 'tenure_charge', tbin, mbin, y FROM lab
)
SELECT matrix, row_level, col_level, count(*)::BIGINT AS customers, avg(y) * 100.0 AS churn_pct
FROM pairs
WHERE row_level IS NOT NULL AND col_level IS NOT NULL AND y IS NOT NULL
GROUP BY matrix, row_level, col_level
