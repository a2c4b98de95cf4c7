-- Each stored value of the coded raw columns, its row count and whether the marts test it.
SELECT 'clienti' AS tabella, 'stato' AS colonna, stato AS valore, COUNT(*) AS num_righe,
       COALESCE(stato IN ('CHIUSO'), FALSE) AS riconosciuto
FROM clienti GROUP BY stato
UNION ALL
SELECT 'clienti', 'segmento', segmento, COUNT(*), FALSE FROM clienti GROUP BY segmento
UNION ALL
SELECT 'clienti', 'genere', genere, COUNT(*), FALSE FROM clienti GROUP BY genere
UNION ALL
SELECT 'conti', 'stato', stato, COUNT(*), COALESCE(stato IN ('ATTIVO'), FALSE) FROM conti GROUP BY stato
UNION ALL
SELECT 'movimenti', 'tipo_operazione', tipo_operazione, COUNT(*),
       COALESCE(tipo_operazione IN ('ACCREDITO_STIPENDIO', 'PAGAMENTO_CARTA', 'BONIFICO_IN', 'BONIFICO_OUT', 'PRELIEVO'), FALSE)
FROM movimenti GROUP BY tipo_operazione
UNION ALL
SELECT 'movimenti', 'categoria', categoria, COUNT(*), COALESCE(categoria IN ('INVESTMENT'), FALSE)
FROM movimenti GROUP BY categoria
UNION ALL
SELECT 'movimenti', 'canale', canale, COUNT(*), COALESCE(canale IN ('APP', 'WEB', 'POS', 'ATM', 'FILIALE'), FALSE)
FROM movimenti GROUP BY canale
UNION ALL
SELECT 'movimenti', 'stato', stato, COUNT(*), COALESCE(stato IN ('COMPLETATO'), FALSE) FROM movimenti GROUP BY stato
UNION ALL
SELECT 'reclami', 'stato', stato, COUNT(*), COALESCE(stato IN ('APERTO', 'IN_LAVORAZIONE', 'CHIUSO'), FALSE)
FROM reclami GROUP BY stato
UNION ALL
SELECT 'reclami', 'priorita', priorita, COUNT(*), COALESCE(priorita IN ('ALTA', 'URGENTE'), FALSE)
FROM reclami GROUP BY priorita
UNION ALL
SELECT 'reclami', 'esito', esito, COUNT(*), COALESCE(esito IN ('ACCETTATO', 'RIFIUTATO'), FALSE)
FROM reclami GROUP BY esito
