-- Fine and coarse tenure bands and monthly charge band of every customer, with ordinals.
-- key: customerID
WITH cust AS (
  SELECT customerID, tenure, CASE WHEN isnan(MonthlyCharges) THEN NULL ELSE MonthlyCharges END AS m
  FROM (SELECT DISTINCT ON (customerID) * FROM subscribers)
), b AS (
  SELECT customerID,
         CASE WHEN tenure <= 3 THEN 1 WHEN tenure <= 6 THEN 2 WHEN tenure <= 12 THEN 3 WHEN tenure <= 24 THEN 4
              WHEN tenure <= 36 THEN 5 WHEN tenure <= 48 THEN 6 WHEN tenure <= 60 THEN 7 WHEN tenure > 60 THEN 8 END AS f,
         CASE WHEN tenure >= 0 AND tenure <= 12 THEN 1 WHEN tenure > 12 AND tenure <= 24 THEN 2
              WHEN tenure > 24 AND tenure <= 48 THEN 3 WHEN tenure > 48 AND tenure <= 72 THEN 4 END AS co,
         CASE WHEN m >= 0 AND m <= 35 THEN 1 WHEN m > 35 AND m <= 70 THEN 2 WHEN m > 70 AND m <= 100 THEN 3
              WHEN m > 100 THEN 4 END AS ch
  FROM cust
)
SELECT customerID,
       ['0-3', '4-6', '7-12', '13-24', '25-36', '37-48', '49-60', '61+'][f] AS tenure_fine, f::INT AS tenure_fine_ord,
       ['0-12', '13-24', '25-48', '49-72'][co] AS tenure_coarse, co::INT AS tenure_coarse_ord,
       ['0-35', '35-70', '70-100', '100+'][ch] AS charge_band, ch::INT AS charge_band_ord
FROM b
