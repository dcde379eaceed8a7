-- Ids found in only one of the customer table and the score table.
-- key: customerID
WITH c AS (
  SELECT DISTINCT customerID FROM subscribers
), s AS (
  SELECT customerID, count(DISTINCT score_id) AS n, max(scored_at) AS last_scored_at FROM risk_scores GROUP BY customerID
)
SELECT coalesce(c.customerID, s.customerID) AS customerID,
       CASE WHEN c.customerID IS NOT NULL THEN 'unscored' ELSE 'unknown' END AS side,
       coalesce(s.n, 0)::BIGINT AS score_rows, s.last_scored_at
FROM c FULL OUTER JOIN s USING (customerID)
WHERE c.customerID IS NULL OR s.customerID IS NULL
