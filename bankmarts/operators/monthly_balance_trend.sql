WITH months AS (
    SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(data_saldo)) FROM saldi_conti),
        (SELECT date_trunc('month', max(data_saldo)) FROM saldi_conti), INTERVAL 1 MONTH
    )) AS month
), balances AS (
    SELECT month, s.conto_id, arg_max(s.saldo, s.data_saldo) AS saldo
    FROM months JOIN saldi_conti s ON s.data_saldo <= last_day(month) AND s.saldo IS NOT NULL
    GROUP BY month, s.conto_id
)
SELECT year(month) AS anno, month(month) AS mese, segmento, count(*) AS num_conti, sum(b.saldo) AS saldo_totale
FROM balances b JOIN conti USING (conto_id) JOIN clienti USING (cliente_id)
GROUP BY ALL
