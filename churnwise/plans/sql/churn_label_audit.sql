-- Every distinct raw label value, its count and how it reads.
-- key: raw_value
WITH ws AS (
  SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760)
      || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199)
      || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS c
), raw AS (
  SELECT DISTINCT ON (customerID) Churn FROM subscribers
), agg AS (
  SELECT Churn AS raw_value, count(*) AS customers FROM raw GROUP BY Churn
)
SELECT raw_value, customers::BIGINT AS customers,
       (CASE WHEN lower(trim(raw_value, ws.c)) IN ('yes', 'y', 'true', '1') THEN 1
             WHEN lower(trim(raw_value, ws.c)) IN ('no', 'n', 'false', '0') THEN 0 END)::INT AS reads_as,
       lower(trim(raw_value, ws.c)) IN ('yes', 'y', 'true', '1', 'no', 'n', 'false', '0')
         AND raw_value IS NOT NULL AS valid,
       coalesce(raw_value IN ('Yes', 'No'), false) AS strict_valid
FROM agg, ws
