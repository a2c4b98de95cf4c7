WITH tidy AS (
    SELECT * REPLACE (
        nullif(nfc_normalize(upper(trim(regexp_replace(stato, '\s+', ' ', 'g')))), '') AS stato,
        nullif(nfc_normalize(upper(trim(regexp_replace(segmento, '\s+', ' ', 'g')))), '') AS segmento,
        nullif(nfc_normalize(upper(trim(regexp_replace(genere, '\s+', ' ', 'g')))), '') AS genere,
        nullif(nfc_normalize(trim(regexp_replace(citta, '\s+', ' ', 'g'))), '') AS citta,
        nullif(nfc_normalize(trim(regexp_replace(regione, '\s+', ' ', 'g'))), '') AS regione,
        nullif(nfc_normalize(trim(regexp_replace(nome, '\s+', ' ', 'g'))), '') AS nome,
        nullif(nfc_normalize(trim(regexp_replace(cognome, '\s+', ' ', 'g'))), '') AS cognome,
        nfc_normalize(lower(trim(regexp_replace(email, '\s+', ' ', 'g')))) AS email,
        nullif(data_nascita, DATE '1900-01-01') AS data_nascita,
        nullif(score_credito, 0) AS score_credito
    ) FROM clienti
), cities AS (
    SELECT lower(citta) AS folded, first(citta ORDER BY n DESC, citta) AS usual
    FROM (SELECT citta, count(*) AS n FROM tidy GROUP BY citta) GROUP BY folded
), regions AS (
    SELECT lower(regione) AS folded, first(regione ORDER BY n DESC, regione) AS usual
    FROM (SELECT regione, count(*) AS n FROM tidy GROUP BY regione) GROUP BY folded
)
SELECT t.* REPLACE (
    c.usual AS citta, r.usual AS regione,
    CASE WHEN regexp_full_match(email, '[^@\s]+@[^@\s]+\.[^@\s]+') THEN email END AS email
)
FROM tidy t LEFT JOIN cities c ON lower(t.citta) = c.folded LEFT JOIN regions r ON lower(t.regione) = r.folded
