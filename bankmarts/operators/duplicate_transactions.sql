-- Transaction ids stored in more than one row, with distinct versions and statuses.
WITH per_row AS (
  SELECT *, COUNT(*) AS copies FROM movimenti GROUP BY ALL
)
SELECT
  movimento_id,
  CAST(SUM(copies) AS BIGINT) AS num_righe,
  COUNT(*) AS num_versioni,
  COALESCE(list_sort(list_distinct(list(stato) FILTER (WHERE stato IS NOT NULL))), CAST([] AS VARCHAR[])) AS stati
FROM per_row
GROUP BY movimento_id
HAVING SUM(copies) > 1
