SELECT
    fiscaldocument,
    count(id_transacao) AS num_transacoes,
    count(*) FILTER (is_paid) AS num_transacoes_paga,
    coalesce(sum(amount) FILTER (is_paid), 0)::DOUBLE AS num_valor_pago,
    count(*) FILTER (is_unpaid) AS num_transacoes_nao_paga,
    coalesce(sum(amount) FILTER (is_unpaid), 0)::DOUBLE AS num_valor_nao_pago
FROM classified_bills
GROUP BY fiscaldocument
