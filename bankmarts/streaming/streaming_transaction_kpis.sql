-- Final content of the streamed per-customer 12-month transaction KPIs.
SELECT * FROM transaction_kpis
