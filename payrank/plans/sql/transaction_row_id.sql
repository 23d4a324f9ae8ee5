SELECT
    row_number() OVER (
        ORDER BY fiscaldocument NULLS LAST, dt_transacao NULLS LAST, id_transacao
    )::VARCHAR AS row_id,
    id_transacao, fiscaldocument, dt_transacao, num_valor_cobranca, nm_status_cobranca
FROM billing_transactions
