-- NULL and dangling references between the raw tables.
WITH refs AS (
  SELECT 'conti.cliente_id->clienti' AS relazione, r.cliente_id AS ref,
         EXISTS (SELECT 1 FROM clienti AS t WHERE t.cliente_id = r.cliente_id) AS known
  FROM conti AS r
  UNION ALL
  SELECT 'movimenti.conto_id->conti', r.conto_id,
         EXISTS (SELECT 1 FROM conti AS t WHERE t.conto_id = r.conto_id)
  FROM movimenti AS r
  UNION ALL
  SELECT 'reclami.cliente_id->clienti', r.cliente_id,
         EXISTS (SELECT 1 FROM clienti AS t WHERE t.cliente_id = r.cliente_id)
  FROM reclami AS r
  UNION ALL
  SELECT 'clienti.pacchetto_id->pacchetti', r.pacchetto_id,
         EXISTS (SELECT 1 FROM pacchetti AS t WHERE t.pacchetto_id = r.pacchetto_id)
  FROM clienti AS r
)
SELECT
  relazione,
  COUNT(*) AS num_righe,
  COUNT(*) FILTER (WHERE ref IS NULL) AS num_null,
  COUNT(*) FILTER (WHERE ref IS NOT NULL AND NOT known) AS num_orfane,
  COUNT(DISTINCT ref) FILTER (WHERE ref IS NOT NULL AND NOT known) AS num_valori_orfani
FROM refs
GROUP BY relazione
