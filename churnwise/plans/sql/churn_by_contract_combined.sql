-- Churn by canonical contract term over the current and legacy extracts, each and together.
-- key: source, contract
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), both_sources AS (
  SELECT 'current' AS source, Contract, Churn FROM (SELECT DISTINCT ON (customerID) * FROM subscribers)
  UNION ALL
  SELECT 'legacy', Contract, Churn FROM (SELECT DISTINCT ON (customer_id) * FROM legacy_subscribers)
), tagged AS (
  SELECT source,
         CASE lower(trim(Contract, ws.c)) WHEN 'month-to-month' THEN 'Month-to-month'
              WHEN 'one year' THEN 'One year' WHEN 'two year' THEN 'Two year' END AS contract,
         CASE WHEN lower(trim(Churn, ws.c)) IN ('yes', 'y', 'true', '1') THEN 1
              WHEN lower(trim(Churn, ws.c)) IN ('no', 'n', 'false', '0') THEN 0 END AS churn
  FROM both_sources, ws
), lab AS (
  SELECT * FROM tagged WHERE churn IS NOT NULL
  UNION ALL
  SELECT 'all', contract, churn FROM tagged WHERE churn IS NOT NULL
)
SELECT source, contract, count(*)::BIGINT AS customers, sum(churn)::BIGINT AS churners,
       sum(churn) / count(*) AS churn_rate
FROM lab GROUP BY source, contract
