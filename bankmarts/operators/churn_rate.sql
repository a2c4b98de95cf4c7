-- Each catalogue package's closed customers over all its customers.
SELECT
  p.pacchetto_id,
  m.num_clienti_churned,
  m.num_clienti_totali,
  CAST(m.num_clienti_churned AS DOUBLE) / NULLIF(m.num_clienti_totali, 0) AS churn_rate
FROM pacchetti AS p
LEFT JOIN package_customer_kpis AS m ON m.pacchetto_id = p.pacchetto_id
