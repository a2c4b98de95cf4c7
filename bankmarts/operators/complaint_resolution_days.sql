WITH measured AS (
    SELECT priorita, pacchetto_id, date_diff('day', r.data_apertura, (
        SELECT max(data_chiusura) FROM chiusure_reclami x WHERE x.reclamo_id = r.reclamo_id
    )) AS giorni
    FROM reclami r JOIN clienti c USING (cliente_id)
    WHERE r.stato = 'CHIUSO' AND pacchetto_id IS NOT NULL
)
SELECT priorita, pacchetto_id, count(*) AS num_reclami_chiusi, count(giorni) AS num_misurati, avg(giorni) AS giorni_medi,
    quantile_disc(giorni, 0.9) AS giorni_p90, max(giorni) AS giorni_massimi
FROM measured GROUP BY ALL
