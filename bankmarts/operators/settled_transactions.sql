WITH finals AS (
    SELECT movimento_id, count(DISTINCT stato) FILTER (WHERE stato <> 'IN_ATTESA') AS n
    FROM movimenti GROUP BY movimento_id
), ranked AS (
    SELECT DISTINCT m.*, CASE WHEN stato <> 'IN_ATTESA' THEN 0 WHEN stato = 'IN_ATTESA' THEN 1 ELSE 2 END AS rank
    FROM movimenti m JOIN finals USING (movimento_id) WHERE n <= 1
)
SELECT movimento_id, conto_id, data_operazione, tipo_operazione, categoria, canale, importo, stato
FROM ranked r
WHERE rank = (SELECT min(rank) FROM ranked x WHERE x.movimento_id = r.movimento_id)
