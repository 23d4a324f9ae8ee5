WITH winners AS (
    SELECT *
    FROM billing_updates
    QUALIFY row_number() OVER (
        PARTITION BY id_transacao ORDER BY ts_alteracao DESC, id_alteracao DESC
    ) = 1
)
SELECT
    id_transacao, fiscaldocument, dt_transacao, num_valor_cobranca, nm_status_cobranca,
    id_alteracao
FROM winners
WHERE NOT fl_excluida
UNION ALL
SELECT DISTINCT
    id_transacao, fiscaldocument, dt_transacao, num_valor_cobranca, nm_status_cobranca,
    NULL
FROM billing_transactions
WHERE id_transacao NOT IN (SELECT id_transacao FROM winners)
