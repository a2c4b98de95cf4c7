-- Row count of each of the ten tables written by the nightly refresh.
SELECT 'stg_cliente_conti' AS tbl, COUNT(*) AS num_righe FROM account_kpis
UNION ALL SELECT 'stg_cliente_movimenti', COUNT(*) FROM transaction_kpis
UNION ALL SELECT 'stg_cliente_reclami', COUNT(*) FROM complaint_kpis
UNION ALL SELECT 'stg_cliente_categoria_spesa', COUNT(*) FROM top_spend_category
UNION ALL SELECT 'dm_cliente_360', COUNT(*) FROM customer_360
UNION ALL SELECT 'stg_pacchetto_clienti', COUNT(*) FROM package_customer_kpis
UNION ALL SELECT 'stg_pacchetto_reclami', COUNT(*) FROM package_complaint_kpis
UNION ALL SELECT 'dm_pacchetto_performance', COUNT(*) FROM package_performance
UNION ALL SELECT 'stg_movimenti_arricchiti', COUNT(*) FROM enriched_transactions
UNION ALL SELECT 'dm_movimenti_mensili_segmento', COUNT(*) FROM monthly_segment_flows
