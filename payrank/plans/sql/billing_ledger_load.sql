SELECT *,
    CASE
        WHEN coalesce(trim(fiscaldocument, ' '), '') = '' THEN 'no_document'
        WHEN dt_transacao IS NULL THEN 'no_date'
        WHEN NOT coalesce(isfinite(num_valor_cobranca), false) THEN 'no_amount'
        WHEN coalesce(trim(nm_status_cobranca, ' '), '') = '' THEN 'no_status'
    END AS reject_reason,
    CASE WHEN reject_reason IS NULL THEN date_trunc('month', dt_transacao)::DATE END AS ledger_month
FROM (
    SELECT
        id_transacao, fiscaldocument, dt_transacao, num_valor_cobranca, nm_status_cobranca,
        count(*) AS copies
    FROM billing_transactions
    GROUP BY ALL
)
