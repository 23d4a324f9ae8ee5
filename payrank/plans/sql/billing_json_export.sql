SELECT
    id_transacao, fiscaldocument, dt_transacao,
    CASE WHEN isfinite(num_valor_cobranca) THEN round_even(num_valor_cobranca, 4) END
        AS num_valor_cobranca,
    nm_status_cobranca
FROM billing_transactions
