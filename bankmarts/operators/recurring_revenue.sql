-- Each catalogue package's monthly and yearly fee revenue from all its customers.
SELECT
  p.pacchetto_id,
  m.num_clienti_totali,
  p.canone_mensile,
  CAST(m.num_clienti_totali * p.canone_mensile AS DECIMAL(38,2)) AS revenue_mensile_stimata,
  CAST(m.num_clienti_totali * p.canone_mensile * 12 AS DECIMAL(38,2)) AS revenue_annua_stimata
FROM pacchetti AS p
LEFT JOIN package_customer_kpis AS m ON m.pacchetto_id = p.pacchetto_id
