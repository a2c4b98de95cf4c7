-- Each catalogue package's complaints per customer, all customers counted.
SELECT
  p.pacchetto_id,
  r.num_reclami,
  m.num_clienti_totali,
  CAST(r.num_reclami AS DOUBLE) / NULLIF(m.num_clienti_totali, 0) AS reclami_per_cliente
FROM pacchetti AS p
LEFT JOIN package_customer_kpis AS m ON m.pacchetto_id = p.pacchetto_id
LEFT JOIN package_complaint_kpis AS r ON r.pacchetto_id = p.pacchetto_id
