SELECT
    fiscaldocument, num_transacoes, num_transacoes_paga, num_valor_pago,
    num_transacoes_nao_paga, num_valor_nao_pago,
    round_even(COLUMNS('^(num_pontos_.*|num_score)$'), 4) AS '\1'
FROM customer_score
