"""Result schemas of every query, as Spark DDL column lists."""

CUSTOMER_360 = (
    "cliente_id bigint, nome string, cognome string, data_nascita date, eta bigint, genere string, "
    "citta string, regione string, email string, stato_cliente string, segmento string, pacchetto_id bigint, "
    "pacchetto_nome string, canone_mensile decimal(18,2), data_apertura date, aum decimal(18,2), "
    "reddito_annuo decimal(18,2), score_credito int, num_conti bigint, num_conti_attivi bigint, "
    "saldo_totale decimal(28,2), fido_totale decimal(28,2), anni_anzianita bigint, num_movimenti_12m bigint, "
    "tot_entrate_12m decimal(28,2), tot_uscite_12m decimal(28,2), saldo_netto_12m decimal(28,2), "
    "num_stipendi bigint, tot_stipendi decimal(28,2), num_pag_carta bigint, num_investimenti bigint, "
    "tot_investimenti decimal(28,2), data_ultimo_movimento date, categoria_spesa_top string, "
    "num_reclami_totali bigint, num_reclami_aperti bigint, num_reclami_priorita_alta bigint, "
    "tot_rimborsi decimal(28,2), soddisfazione_media double, value_tier string, churn_risk_reclami string, "
    "engagement_status string, etl_loaded_at timestamp"
)
TRANSACTION_KPIS = (
    "cliente_id bigint, num_movimenti_12m bigint, tot_entrate_12m decimal(28,2), tot_uscite_12m decimal(28,2), "
    "saldo_netto_12m decimal(28,2), importo_medio double, num_stipendi bigint, tot_stipendi decimal(28,2), "
    "num_pag_carta bigint, num_investimenti bigint, tot_investimenti decimal(28,2), data_ultimo_movimento date"
)
FLOW_MEASURES = (
    "num_movimenti bigint, num_clienti_attivi bigint, tot_entrate decimal(28,2), tot_uscite decimal(28,2), "
    "flusso_netto decimal(28,2), importo_medio double, valore_assoluto_medio double, num_stipendi bigint, "
    "num_pag_carta bigint, num_bonifici_in bigint, num_bonifici_out bigint, num_prelievi bigint, "
    "num_ops_app bigint, num_ops_web bigint, num_ops_pos bigint, num_ops_atm bigint, num_ops_filiale bigint, "
    "pct_digitale double"
)
MONTHLY_SEGMENT_FLOWS = f"mese bigint, segmento string, {FLOW_MEASURES}, etl_loaded_at timestamp"
ENRICHED = (
    "movimento_id bigint, data_operazione date, tipo_operazione string, categoria string, canale string, "
    "importo decimal(18,2), stato string, conto_id bigint, cliente_id bigint, segmento string, regione string, "
    "pacchetto_id bigint"
)
PACKAGE_PERFORMANCE = (
    "pacchetto_id bigint, pacchetto_nome string, segmento string, canone_mensile decimal(18,2), "
    "cashback_pct decimal(5,2), data_lancio date, mesi_sul_mercato bigint, num_clienti_totali bigint, "
    "num_clienti_attivi bigint, num_clienti_churned bigint, churn_rate double, aum_totale decimal(28,2), "
    "aum_medio double, score_credito_medio double, revenue_mensile_stimata decimal(38,2), "
    "revenue_annua_stimata decimal(38,2), num_reclami bigint, num_reclami_critici bigint, "
    "reclami_per_cliente double, tot_rimborsi_erogati decimal(28,2), soddisfazione_media double, "
    "tasso_accoglimento double, performance_tier string, etl_loaded_at timestamp"
)
ROW_COUNTS = "tbl string, num_righe bigint"
SHORT_FLOWS = (
    "num_movimenti bigint, num_clienti_attivi bigint, tot_entrate decimal(28,2), tot_uscite decimal(28,2), "
    "flusso_netto decimal(28,2), pct_digitale double"
)

SCHEMAS = {
    "account_kpis": (
        "cliente_id bigint, num_conti bigint, num_conti_attivi bigint, saldo_totale decimal(28,2), "
        "fido_totale decimal(28,2), data_primo_conto date, data_ultimo_conto date, anni_anzianita bigint"
    ),
    "transaction_kpis": TRANSACTION_KPIS,
    "complaint_kpis": (
        "cliente_id bigint, num_reclami_totali bigint, num_reclami_aperti bigint, "
        "num_reclami_in_lavorazione bigint, num_reclami_chiusi bigint, num_reclami_priorita_alta bigint, "
        "num_accolti bigint, num_rifiutati bigint, tot_rimborsi decimal(28,2), soddisfazione_media double, "
        "data_ultimo_reclamo date"
    ),
    "top_spend_category": "cliente_id bigint, categoria_top string, tot_speso decimal(28,2)",
    "customer_category_spend": "cliente_id bigint, categoria string, tot_speso decimal(28,2), num_movimenti bigint",
    "customer_360": CUSTOMER_360,
    "value_tier": "cliente_id bigint, aum decimal(18,2), value_tier string",
    "complaint_churn_risk": (
        "cliente_id bigint, num_reclami_priorita_alta bigint, num_reclami_totali bigint, churn_risk_reclami string"
    ),
    "engagement_status": (
        "cliente_id bigint, data_ultimo_movimento date, num_movimenti_12m bigint, engagement_status string"
    ),
    "top_customers_per_segment": (
        "segmento string, cliente_id bigint, posizione bigint, aum decimal(18,2), value_tier string, "
        "engagement_status string"
    ),
    "customer_class_matrix": (
        "value_tier string, churn_risk_reclami string, engagement_status string, num_clienti bigint, "
        "aum_totale decimal(28,2), num_clienti_chiusi bigint"
    ),
    "enriched_transactions": ENRICHED,
    "monthly_segment_flows": MONTHLY_SEGMENT_FLOWS,
    "digital_share": "mese bigint, segmento string, num_movimenti bigint, num_digitali bigint, pct_digitale double",
    "monthly_flows_by_year": f"anno bigint, mese bigint, segmento string, {FLOW_MEASURES}",
    "monthly_region_flows": f"mese bigint, regione string, {SHORT_FLOWS}",
    "monthly_package_flows": f"mese bigint, pacchetto_id bigint, {SHORT_FLOWS}",
    "approx_monthly_active_customers": (
        "mese bigint, segmento string, num_movimenti bigint, num_clienti_attivi_stima bigint"
    ),
    "streaming_monthly_segment_flows": f"mese bigint, segmento string, {FLOW_MEASURES}",
    "streaming_enriched_transactions": ENRICHED,
    "streaming_transaction_kpis": TRANSACTION_KPIS,
    "refresh_customer_360": CUSTOMER_360,
    "refresh_package_performance": PACKAGE_PERFORMANCE,
    "refresh_monthly_segment_flows": MONTHLY_SEGMENT_FLOWS,
    "refresh_all_marts": ROW_COUNTS,
    "layer_row_counts": ROW_COUNTS,
    "top_customers_by_aum": (
        "cliente_id bigint, nome string, cognome string, segmento string, value_tier string, aum decimal(18,2), "
        "engagement_status string, churn_risk_reclami string, num_reclami_totali bigint"
    ),
    "package_customer_kpis": (
        "pacchetto_id bigint, num_clienti_totali bigint, num_clienti_attivi bigint, num_clienti_churned bigint, "
        "aum_totale decimal(28,2), aum_medio double, reddito_totale decimal(28,2), score_medio double, "
        "data_prima_sottoscrizione date, data_ultima_sottoscrizione date"
    ),
    "package_complaint_kpis": (
        "pacchetto_id bigint, num_reclami bigint, num_reclami_critici bigint, tot_rimborsi_erogati decimal(28,2), "
        "soddisfazione_media double, tasso_accoglimento double"
    ),
    "package_performance": PACKAGE_PERFORMANCE,
    "performance_tier": (
        "pacchetto_id bigint, num_clienti_attivi bigint, soddisfazione_media double, performance_tier string"
    ),
    "recurring_revenue": (
        "pacchetto_id bigint, num_clienti_totali bigint, canone_mensile decimal(18,2), "
        "revenue_mensile_stimata decimal(38,2), revenue_annua_stimata decimal(38,2)"
    ),
    "churn_rate": "pacchetto_id bigint, num_clienti_churned bigint, num_clienti_totali bigint, churn_rate double",
    "complaints_per_customer": (
        "pacchetto_id bigint, num_reclami bigint, num_clienti_totali bigint, reclami_per_cliente double"
    ),
    "acceptance_rate": "pacchetto_id bigint, num_accettati bigint, num_chiusi bigint, tasso_accoglimento double",
    "raw_table_profile": (
        "tabella string, num_righe bigint, num_chiavi bigint, num_chiavi_null bigint, "
        "num_righe_chiave_ripetuta bigint, num_righe_doppie bigint"
    ),
    "referential_integrity": (
        "relazione string, num_righe bigint, num_null bigint, num_orfane bigint, num_valori_orfani bigint"
    ),
    "orphan_transactions": (
        "movimento_id bigint, conto_id bigint, data_operazione date, tipo_operazione string, categoria string, "
        "canale string, importo decimal(18,2), stato string"
    ),
    "customers_without_accounts": "cliente_id bigint, stato string, segmento string, data_apertura date",
    "duplicate_transactions": "movimento_id bigint, num_righe bigint, num_versioni bigint, stati array<string>",
    "valuable_customers_at_risk": (
        "cliente_id bigint, segmento string, aum decimal(18,2), value_tier string, engagement_status string, "
        "churn_risk_reclami string, num_reclami_totali bigint, data_ultimo_movimento date"
    ),
    "package_segment_fit": (
        "pacchetto_id bigint, segmento string, num_clienti_totali bigint, num_clienti_target bigint, "
        "quota_target double"
    ),
    "closed_customers_with_activity": (
        "cliente_id bigint, segmento string, data_apertura_cliente date, num_movimenti_12m bigint, "
        "saldo_netto_12m decimal(28,2), data_ultimo_movimento date"
    ),
    "package_revenue_by_segment": (
        "pacchetto_id bigint, segmento string, num_clienti bigint, canone_mensile decimal(18,2), "
        "revenue_mensile_stimata decimal(38,2)"
    ),
    "code_value_profile": (
        "tabella string, colonna string, valore string, num_righe bigint, riconosciuto boolean"
    ),
    "settled_transactions": (
        "movimento_id bigint, conto_id bigint, data_operazione date, tipo_operazione string, categoria string, "
        "canale string, importo decimal(18,2), stato string"
    ),
    "balance_reconciliation": (
        "conto_id bigint, data_da date, data_a date, saldo_iniziale decimal(18,2), saldo_finale decimal(18,2), "
        "num_movimenti bigint, movimenti_netti decimal(28,2), scostamento decimal(28,2)"
    ),
    "monthly_balance_trend": "anno bigint, mese bigint, segmento string, num_conti bigint, saldo_totale decimal(28,2)",
    "monthly_churn": "anno bigint, mese bigint, pacchetto_id bigint, num_clienti_churned bigint",
    "complaint_resolution_days": (
        "priorita string, pacchetto_id bigint, num_reclami_chiusi bigint, num_misurati bigint, giorni_medi double, "
        "giorni_p90 bigint, giorni_massimi bigint"
    ),
    "clean_customers": (
        "cliente_id bigint, nome string, cognome string, data_nascita date, genere string, citta string, regione string, "
        "email string, stato string, segmento string, pacchetto_id bigint, data_apertura date, aum decimal(18,2), "
        "reddito_annuo decimal(18,2), score_credito int"
    ),
    "linked_customers": "cliente_id bigint, gruppo_id bigint, num_clienti bigint",
    "overdraft_usage": (
        "conto_id bigint, anno bigint, mese bigint, giorni_scoperto bigint, giorni_oltre_fido bigint, "
        "saldo_minimo decimal(28,2), somma_scoperti decimal(38,2)"
    ),
    "unusual_transactions": (
        "movimento_id bigint, conto_id bigint, data_operazione date, importo decimal(18,2), num_precedenti bigint, "
        "media double, deviazione double"
    ),
}
