-- Overall lbl, lbl by contract, payment method and fine tenure band, top three levels ranked.
-- key: summary, level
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
  SELECT * FROM cust WHERE lbl IS NOT NULL
), seg AS (
  SELECT 'Contract' AS summary, Contract AS level, count(*) AS customers, sum(lbl) AS churners, avg(lbl) AS churn_rate
  FROM lab GROUP BY Contract
  UNION ALL
  SELECT 'PaymentMethod', PaymentMethod, count(*), sum(lbl), avg(lbl) FROM lab GROUP BY PaymentMethod
), bands AS (
  SELECT * FROM (VALUES ('0-3'), ('4-6'), ('7-12'), ('13-24'), ('25-36'), ('37-48'), ('49-60'), ('61+')) v(level)
), banded AS (
  SELECT CASE WHEN tenure <= 3 THEN '0-3' WHEN tenure <= 6 THEN '4-6' WHEN tenure <= 12 THEN '7-12'
              WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 36 THEN '25-36' WHEN tenure <= 48 THEN '37-48'
              WHEN tenure <= 60 THEN '49-60' WHEN tenure > 60 THEN '61+' END AS level, lbl
  FROM lab
)
SELECT 'overall' AS summary, NULL::VARCHAR AS level, count(*)::BIGINT AS customers, sum(lbl)::BIGINT AS churners,
       avg(lbl) AS churn_rate, NULL::INT AS top3_rank
FROM lab
UNION ALL
SELECT summary, level, customers::BIGINT, churners::BIGINT, churn_rate,
       CASE WHEN row_number() OVER (PARTITION BY summary ORDER BY churn_rate DESC, level ASC NULLS LAST) <= 3
            THEN row_number() OVER (PARTITION BY summary ORDER BY churn_rate DESC, level ASC NULLS LAST) END::INT
FROM seg
UNION ALL
SELECT 'tenure_band', b.level, count(x.lbl)::BIGINT, coalesce(sum(x.lbl), 0)::BIGINT, avg(x.lbl), NULL::INT
FROM bands b LEFT JOIN banded x USING (level)
GROUP BY b.level
