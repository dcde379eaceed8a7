-- How total-charges text converts: counts per outcome and the distinct failing values.
-- key: outcome, sample_value
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), raw AS (
  SELECT DISTINCT ON (customerID) customerID, tenure, TotalCharges FROM subscribers
), tagged AS (
  SELECT tenure, trim(TotalCharges, ws.c) AS t,
         CASE WHEN TotalCharges IS NULL THEN 'null'
              WHEN trim(TotalCharges, ws.c) = '' THEN 'blank'
              WHEN regexp_full_match(trim(TotalCharges, ws.c), '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN 'number'
              ELSE 'unparsable' END AS outcome
  FROM raw, ws
)
SELECT outcome, CASE WHEN outcome = 'unparsable' THEN t END AS sample_value, count(*)::BIGINT AS customers,
       CASE WHEN outcome = 'blank' THEN count(*) FILTER (WHERE tenure = 0) END::BIGINT AS blank_with_zero_tenure
FROM tagged
GROUP BY outcome, CASE WHEN outcome = 'unparsable' THEN t END
