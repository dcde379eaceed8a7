-- Churn per right-closed tertile tier (Low, Mid, High) of MonthlyCharges.
-- key: tier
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
), vals AS (
  SELECT MonthlyCharges AS v, lbl FROM cust WHERE lbl IS NOT NULL AND MonthlyCharges IS NOT NULL
), cuts AS (
  SELECT quantile_cont(v, 1 / 3) AS c1, quantile_cont(v, 2 / 3) AS c2 FROM vals
), tagged AS (
  SELECT CASE WHEN v <= c1 THEN 1 WHEN v <= c2 THEN 2 ELSE 3 END AS tier_order, v, lbl FROM vals, cuts
), agg AS (
  SELECT tier_order, count(*) AS customers, sum(lbl) AS churners, avg(lbl) AS churn_rate
  FROM tagged GROUP BY tier_order
), tiers AS (
  SELECT * FROM (VALUES ('Low', 1), ('Mid', 2), ('High', 3)) v(tier, tier_order)
)
SELECT t.tier, t.tier_order::INT AS tier_order,
       CASE t.tier_order WHEN 1 THEN NULL WHEN 2 THEN c1 ELSE c2 END AS lower_cut,
       CASE t.tier_order WHEN 1 THEN c1 WHEN 2 THEN c2 ELSE NULL END AS upper_cut,
       coalesce(a.customers, 0)::BIGINT AS customers, coalesce(a.churners, 0)::BIGINT AS churners,
       a.churn_rate
FROM tiers t CROSS JOIN cuts LEFT JOIN agg a USING (tier_order)
