-- Per catalogue package: its customers, those in the package's target segment, and their share.
SELECT
  p.pacchetto_id,
  p.segmento,
  COUNT(c.cliente_id) AS num_clienti_totali,
  COUNT(c.cliente_id) FILTER (WHERE c.segmento = p.segmento) AS num_clienti_target,
  CAST(COUNT(c.cliente_id) FILTER (WHERE c.segmento = p.segmento) AS DOUBLE)
    / NULLIF(COUNT(c.cliente_id), 0) AS quota_target
FROM pacchetti AS p
LEFT JOIN clienti AS c ON c.pacchetto_id = p.pacchetto_id
GROUP BY p.pacchetto_id, p.segmento
