-- Churn rate of every combination of up to three traits, against the segments with one trait less.
-- key: traits, levels
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), cust AS (
  SELECT s.*, lower(trim(Churn, ws.c)) AS label, ws.c AS blank FROM (SELECT DISTINCT ON (customerID) * FROM subscribers) s, ws
), known AS (
  SELECT * EXCLUDE (Churn), (label IN ('yes', 'y', 'true', '1'))::INT AS churn FROM cust
  WHERE label IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')
), cells AS (
  SELECT customerID, churn, unnest([
    {'t': 'Contract', 'v': lower(trim(Contract, blank))}, {'t': 'InternetService', 'v': lower(trim(InternetService, blank))},
    {'t': 'OnlineSecurity', 'v': lower(trim(OnlineSecurity, blank))}, {'t': 'PaperlessBilling', 'v': lower(trim(PaperlessBilling, blank))},
    {'t': 'PaymentMethod', 'v': lower(trim(PaymentMethod, blank))}, {'t': 'TechSupport', 'v': lower(trim(TechSupport, blank))},
    {'t': 'SeniorCitizen', 'v': SeniorCitizen::VARCHAR},
    {'t': 'tenure', 'v': CASE WHEN tenure BETWEEN 0 AND 12 THEN '0-12' WHEN tenure BETWEEN 13 AND 24 THEN '13-24'
                              WHEN tenure BETWEEN 25 AND 48 THEN '25-48' WHEN tenure BETWEEN 49 AND 72 THEN '49-72' END},
    {'t': 'MonthlyCharges', 'v': CASE WHEN isnan(MonthlyCharges) OR MonthlyCharges < 0 THEN NULL WHEN MonthlyCharges <= 35 THEN '0-35'
                              WHEN MonthlyCharges <= 70 THEN '35-70' WHEN MonthlyCharges <= 100 THEN '70-100' WHEN MonthlyCharges > 100 THEN '100+' END}
  ], recursive := true)
  FROM known
), traits AS (
  SELECT * FROM cells WHERE v IS NOT NULL
), chosen AS (
  SELECT [t] AS traits, [v] AS levels, churn FROM traits
  UNION ALL SELECT [a.t, b.t], [a.v, b.v], a.churn FROM traits a JOIN traits b ON a.customerID = b.customerID AND a.t < b.t
  UNION ALL SELECT [a.t, b.t, c.t], [a.v, b.v, c.v], a.churn FROM traits a JOIN traits b ON a.customerID = b.customerID AND a.t < b.t
            JOIN traits c ON b.customerID = c.customerID AND b.t < c.t
), rated AS (
  SELECT traits, levels, count(*)::BIGINT AS customers, sum(churn)::BIGINT AS churners, avg(churn) AS churn_rate FROM chosen GROUP BY traits, levels
), broader AS (
  SELECT r.traits, r.levels, r.traits[1:i - 1] || r.traits[i + 1:] AS less_traits, r.levels[1:i - 1] || r.levels[i + 1:] AS less_levels
  FROM rated r, range(1, 4) AS places(i) WHERE i <= len(r.traits) AND len(r.traits) > 1
), highest AS (
  SELECT b.traits, b.levels, max(r.churn_rate) AS rate FROM broader b JOIN rated r ON r.traits = b.less_traits AND r.levels = b.less_levels
  GROUP BY b.traits, b.levels
)
SELECT r.traits, r.levels, customers, churners, churn_rate,
       churn_rate - coalesce(h.rate, (SELECT avg(churn) FROM known)) AS excess_rate
FROM rated r LEFT JOIN highest h USING (traits, levels)
