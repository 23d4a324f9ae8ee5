SELECT
    fiscaldocument,
    month_start,
    count(*) FILTER (dt_transacao >= month_start) AS bills_in_month,
    count(id_transacao) AS num_transacoes,
    count(*) FILTER (is_paid) AS num_transacoes_paga,
    coalesce(sum(amount) FILTER (is_paid), 0)::DOUBLE AS num_valor_pago,
    count(*) FILTER (is_unpaid) AS num_transacoes_nao_paga,
    coalesce(sum(amount) FILTER (is_unpaid), 0)::DOUBLE AS num_valor_nao_pago
FROM calendar_months
JOIN classified_bills ON dt_transacao BETWEEN DATE '2010-01-01' AND last_day(month_start)
WHERE fiscaldocument IS NOT NULL
GROUP BY fiscaldocument, month_start
