-- One column_level row per customer and non-null text cell.
-- key: customerID, feature
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cust AS (
  SELECT s.customerID, s.SeniorCitizen, s.tenure,
         CASE WHEN isnan(s.MonthlyCharges) THEN NULL ELSE s.MonthlyCharges END AS MonthlyCharges,
         CASE WHEN regexp_full_match(trim(s.TotalCharges, ws.c), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(s.TotalCharges, ws.c) AS DOUBLE) END AS TotalCharges,
         trim(s.gender, ws.c) AS gender,
         trim(s.Partner, ws.c) AS Partner,
         trim(s.Dependents, ws.c) AS Dependents,
         trim(s.PhoneService, ws.c) AS PhoneService,
         trim(s.MultipleLines, ws.c) AS MultipleLines,
         trim(s.InternetService, ws.c) AS InternetService,
         trim(s.OnlineSecurity, ws.c) AS OnlineSecurity,
         trim(s.OnlineBackup, ws.c) AS OnlineBackup,
         trim(s.DeviceProtection, ws.c) AS DeviceProtection,
         trim(s.TechSupport, ws.c) AS TechSupport,
         trim(s.StreamingTV, ws.c) AS StreamingTV,
         trim(s.StreamingMovies, ws.c) AS StreamingMovies,
         trim(s.Contract, ws.c) AS Contract,
         trim(s.PaperlessBilling, ws.c) AS PaperlessBilling,
         trim(s.PaymentMethod, ws.c) AS PaymentMethod,
         trim(s.Churn, ws.c) AS Churn,
         CASE WHEN lower(trim(s.Churn, ws.c)) IN ('yes', 'y', 'true', '1') THEN 1
              WHEN lower(trim(s.Churn, ws.c)) IN ('no', 'n', 'false', '0') THEN 0 END AS lbl
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s, ws
)
SELECT customerID, col || '_' || level AS feature FROM cust UNPIVOT (level FOR col IN (gender, Partner, Dependents, PhoneService, MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection, TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod))
