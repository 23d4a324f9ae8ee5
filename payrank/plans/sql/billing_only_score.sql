WITH points AS (
    SELECT *,
        (num_transacoes - min(num_transacoes) OVER peers)
            / nullif(max(num_transacoes) OVER peers - min(num_transacoes) OVER peers, 0)
            AS num_pontos_transacoes,
        (num_transacoes_paga - min(num_transacoes_paga) OVER peers)
            / nullif(max(num_transacoes_paga) OVER peers - min(num_transacoes_paga) OVER peers, 0)
            AS num_pontos_transacoes_paga,
        (num_valor_pago - min(num_valor_pago) OVER peers)
            / nullif(max(num_valor_pago) OVER peers - min(num_valor_pago) OVER peers, 0)
            AS num_pontos_valor_pago,
        (max(num_transacoes_nao_paga) OVER peers - num_transacoes_nao_paga)
            / nullif(max(num_transacoes_nao_paga) OVER peers - min(num_transacoes_nao_paga) OVER peers, 0)
            AS num_pontos_transacoes_nao_paga,
        (max(num_valor_nao_pago) OVER peers - num_valor_nao_pago)
            / nullif(max(num_valor_nao_pago) OVER peers - min(num_valor_nao_pago) OVER peers, 0)
            AS num_pontos_valor_nao_pago,
        num_pontos_transacoes + num_pontos_transacoes_paga + num_pontos_valor_pago
            + num_pontos_transacoes_nao_paga + num_pontos_valor_nao_pago AS num_pontos_totais
    FROM customer_summary
    WINDOW peers AS ()
), scored AS (
    SELECT *,
        (num_pontos_totais - min(num_pontos_totais) OVER peers)
            / nullif(max(num_pontos_totais) OVER peers - min(num_pontos_totais) OVER peers, 0)
            AS num_score
    FROM points
    WINDOW peers AS ()
)
SELECT * FROM scored
