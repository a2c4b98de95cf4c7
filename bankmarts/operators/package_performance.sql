-- One row per catalogue package: market age, customers, churn, revenue, complaints and tier.
SELECT
  p.pacchetto_id,
  p.nome AS pacchetto_nome,
  p.segmento, p.canone_mensile, p.cashback_pct, p.data_lancio,
  CAST((year(DATE '$as_of') - year(p.data_lancio)) * 12 + month(DATE '$as_of') - month(p.data_lancio) AS BIGINT)
    AS mesi_sul_mercato,
  COALESCE(m.num_clienti_totali, 0) AS num_clienti_totali,
  COALESCE(m.num_clienti_attivi, 0) AS num_clienti_attivi,
  COALESCE(m.num_clienti_churned, 0) AS num_clienti_churned,
  CAST(m.num_clienti_churned AS DOUBLE) / NULLIF(m.num_clienti_totali, 0) AS churn_rate,
  CAST(COALESCE(m.aum_totale, 0) AS DECIMAL(28,2)) AS aum_totale,
  CAST(COALESCE(m.aum_medio, 0) AS DOUBLE) AS aum_medio,
  CAST(COALESCE(m.score_medio, 0) AS DOUBLE) AS score_credito_medio,
  CAST(m.num_clienti_totali * p.canone_mensile AS DECIMAL(38,2)) AS revenue_mensile_stimata,
  CAST(m.num_clienti_totali * p.canone_mensile * 12 AS DECIMAL(38,2)) AS revenue_annua_stimata,
  COALESCE(r.num_reclami, 0) AS num_reclami,
  COALESCE(r.num_reclami_critici, 0) AS num_reclami_critici,
  CAST(r.num_reclami AS DOUBLE) / NULLIF(m.num_clienti_totali, 0) AS reclami_per_cliente,
  CAST(COALESCE(r.tot_rimborsi_erogati, 0) AS DECIMAL(28,2)) AS tot_rimborsi_erogati,
  r.soddisfazione_media,
  r.tasso_accoglimento,
  CASE
    WHEN m.num_clienti_attivi >= 30 AND r.soddisfazione_media >= 3.5 THEN 'STAR'
    WHEN m.num_clienti_attivi >= 15 THEN 'GROWING'
    WHEN m.num_clienti_attivi >= 5 THEN 'NICHE'
    ELSE 'UNDERPERFORMING'
  END AS performance_tier,
  TIMESTAMP '$loaded_at' AS etl_loaded_at
FROM pacchetti AS p
LEFT JOIN package_customer_kpis AS m ON m.pacchetto_id = p.pacchetto_id
LEFT JOIN package_complaint_kpis AS r ON r.pacchetto_id = p.pacchetto_id
