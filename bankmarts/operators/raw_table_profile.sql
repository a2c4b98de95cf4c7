-- Rows, distinct, NULL and repeated keys, and exact repeated rows of each raw table.
WITH per_row AS (
  SELECT 'clienti' AS tabella, cliente_id AS k, copies FROM (SELECT *, COUNT(*) AS copies FROM clienti GROUP BY ALL)
  UNION ALL
  SELECT 'conti', conto_id, copies FROM (SELECT *, COUNT(*) AS copies FROM conti GROUP BY ALL)
  UNION ALL
  SELECT 'movimenti', movimento_id, copies FROM (SELECT *, COUNT(*) AS copies FROM movimenti GROUP BY ALL)
  UNION ALL
  SELECT 'reclami', reclamo_id, copies FROM (SELECT *, COUNT(*) AS copies FROM reclami GROUP BY ALL)
  UNION ALL
  SELECT 'pacchetti', pacchetto_id, copies FROM (SELECT *, COUNT(*) AS copies FROM pacchetti GROUP BY ALL)
),
per_key AS (
  SELECT tabella, k, SUM(copies) AS n, COUNT(*) AS d FROM per_row GROUP BY tabella, k
)
SELECT
  tabella,
  CAST(SUM(n) AS BIGINT) AS num_righe,
  COUNT(k) AS num_chiavi,
  CAST(COALESCE(SUM(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS num_chiavi_null,
  CAST(COALESCE(SUM(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0) AS BIGINT) AS num_righe_chiave_ripetuta,
  CAST(SUM(n - d) AS BIGINT) AS num_righe_doppie
FROM per_key
GROUP BY tabella
