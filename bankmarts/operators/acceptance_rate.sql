-- Per package id held by some customer: accepted over closed complaints of its customers.
SELECT
  c.pacchetto_id,
  COUNT(*) FILTER (WHERE r.esito = 'ACCETTATO') AS num_accettati,
  COUNT(*) FILTER (WHERE r.stato = 'CHIUSO') AS num_chiusi,
  CAST(COUNT(*) FILTER (WHERE r.esito = 'ACCETTATO') AS DOUBLE)
    / NULLIF(COUNT(*) FILTER (WHERE r.stato = 'CHIUSO'), 0) AS tasso_accoglimento
FROM clienti AS c
LEFT JOIN reclami AS r ON r.cliente_id = c.cliente_id
WHERE c.pacchetto_id IS NOT NULL
GROUP BY c.pacchetto_id
