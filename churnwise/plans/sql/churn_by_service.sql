-- Churn rate of every level of every service feature, ranked across features.
-- key: feature, level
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
  SELECT PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
         TechSupport, StreamingTV, StreamingMovies, lbl
  FROM cust WHERE lbl IS NOT NULL
), longf AS (
  SELECT * FROM lab UNPIVOT INCLUDE NULLS (level FOR feature IN (PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
         TechSupport, StreamingTV, StreamingMovies))
), rates AS (
  SELECT feature, level, count(*) AS customers, sum(lbl) AS churners, avg(lbl) AS churn_rate
  FROM longf GROUP BY feature, level
)
SELECT feature, level, customers::BIGINT AS customers, churners::BIGINT AS churners, churn_rate,
       row_number() OVER (ORDER BY churn_rate DESC, feature, level ASC NULLS LAST)::INT AS overall_rank
FROM rates
