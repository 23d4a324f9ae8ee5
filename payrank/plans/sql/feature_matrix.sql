SELECT
    fiscaldocument,
    [
        coalesce(num_pontos_transacoes, 0),
        coalesce(num_pontos_transacoes_paga, 0),
        coalesce(num_pontos_valor_pago, 0),
        coalesce(num_pontos_transacoes_nao_paga, 0),
        coalesce(num_pontos_valor_nao_pago, 0)
    ] AS features
FROM customer_score
