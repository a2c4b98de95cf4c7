-- Row count of each customer staging table and of the customer 360 mart.
SELECT 'stg_cliente_conti' AS tbl, COUNT(*) AS num_righe FROM account_kpis
UNION ALL SELECT 'stg_cliente_movimenti', COUNT(*) FROM transaction_kpis
UNION ALL SELECT 'stg_cliente_reclami', COUNT(*) FROM complaint_kpis
UNION ALL SELECT 'stg_cliente_categoria_spesa', COUNT(*) FROM top_spend_category
UNION ALL SELECT 'dm_cliente_360', COUNT(*) FROM customer_360
