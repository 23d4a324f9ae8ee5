SELECT
    date_trunc('month', dt_transacao)::DATE AS month_start,
    count(id_transacao) AS num_transacoes,
    count(*) FILTER (is_paid) AS num_transacoes_paga,
    coalesce(sum(amount) FILTER (is_paid), 0)::DOUBLE AS num_valor_pago,
    count(*) FILTER (is_unpaid) AS num_transacoes_nao_paga,
    coalesce(sum(amount) FILTER (is_unpaid), 0)::DOUBLE AS num_valor_nao_pago,
    count(*) FILTER (date_trunc('month', ts_registro) > date_trunc('month', dt_transacao))
        AS late_rows
FROM classified_bills
GROUP BY month_start
