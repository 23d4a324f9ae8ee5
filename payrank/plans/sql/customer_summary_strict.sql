WITH gaps AS (
    SELECT
        fiscaldocument AS document,
        count(nm_status_cobranca) = count(*) AS statuses_known,
        count(*) FILTER (is_paid AND amount IS NULL) = 0 AS paid_known,
        count(*) FILTER (is_unpaid AND amount IS NULL) = 0 AS unpaid_known
    FROM classified_bills
    GROUP BY fiscaldocument
)
SELECT
    fiscaldocument,
    num_transacoes,
    CASE WHEN statuses_known THEN num_transacoes_paga END AS num_transacoes_paga,
    CASE WHEN statuses_known AND paid_known THEN num_valor_pago END AS num_valor_pago,
    CASE WHEN statuses_known THEN num_transacoes_nao_paga END AS num_transacoes_nao_paga,
    CASE WHEN statuses_known AND unpaid_known THEN num_valor_nao_pago END AS num_valor_nao_pago
FROM customer_summary
JOIN gaps ON fiscaldocument IS NOT DISTINCT FROM document
