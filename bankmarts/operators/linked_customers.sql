WITH RECURSIVE named AS (
    SELECT cliente_id, nullif(data_nascita, DATE '1900-01-01') AS nato,
        nullif(nfc_normalize(lower(trim(regexp_replace(email, '\s+', ' ', 'g')))), '') AS email,
        nullif(nfc_normalize(lower(trim(regexp_replace(nome, '\s+', ' ', 'g')))), '') AS nome,
        nullif(nfc_normalize(lower(trim(regexp_replace(cognome, '\s+', ' ', 'g')))), '') AS cognome
    FROM clienti
), links AS (
    SELECT a.cliente_id AS a, b.cliente_id AS b FROM named a JOIN named b USING (email)
    UNION SELECT a.cliente_id, b.cliente_id FROM named a JOIN named b USING (nome, cognome, nato)
), reached(cliente_id, other) AS (
    SELECT cliente_id, cliente_id FROM clienti
    UNION SELECT cliente_id, b FROM reached JOIN links ON other = a
)
SELECT cliente_id, min(other) AS gruppo_id, count(*) AS num_clienti FROM reached GROUP BY cliente_id
