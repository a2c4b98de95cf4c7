-- Each catalogue package's active customers, complaint satisfaction and tier.
SELECT
  p.pacchetto_id,
  m.num_clienti_attivi,
  r.soddisfazione_media,
  CASE
    WHEN m.num_clienti_attivi >= 30 AND r.soddisfazione_media >= 3.5 THEN 'STAR'
    WHEN m.num_clienti_attivi >= 15 THEN 'GROWING'
    WHEN m.num_clienti_attivi >= 5 THEN 'NICHE'
    ELSE 'UNDERPERFORMING'
  END AS performance_tier
FROM pacchetti AS p
LEFT JOIN package_customer_kpis AS m ON m.pacchetto_id = p.pacchetto_id
LEFT JOIN package_complaint_kpis AS r ON r.pacchetto_id = p.pacchetto_id
