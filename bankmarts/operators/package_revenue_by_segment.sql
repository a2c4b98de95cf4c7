-- Monthly fee revenue of each catalogue package by the segment of its customers.
SELECT
  c.pacchetto_id,
  c.segmento,
  COUNT(*) AS num_clienti,
  p.canone_mensile,
  CAST(COUNT(*) * p.canone_mensile AS DECIMAL(38,2)) AS revenue_mensile_stimata
FROM clienti AS c
JOIN pacchetti AS p ON p.pacchetto_id = c.pacchetto_id
GROUP BY c.pacchetto_id, c.segmento, p.canone_mensile
