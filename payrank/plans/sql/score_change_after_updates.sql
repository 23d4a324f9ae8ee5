WITH sides AS (
    SELECT
        'before' AS side,
        fiscaldocument,
        count(id_transacao) AS num_transacoes,
        count(*) FILTER (is_paid) AS num_transacoes_paga,
        coalesce(sum(amount) FILTER (is_paid), 0)::DOUBLE AS num_valor_pago,
        count(*) FILTER (is_unpaid) AS num_transacoes_nao_paga,
        coalesce(sum(amount) FILTER (is_unpaid), 0)::DOUBLE AS num_valor_nao_pago
    FROM (SELECT DISTINCT * FROM classified_bills)
    GROUP BY fiscaldocument
    UNION ALL
    SELECT 'after', * FROM summary_incremental_refresh
), customers AS (
    SELECT * FROM sides WHERE fiscaldocument IN (SELECT nationalid FROM person_raw)
), points AS (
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
    FROM customers
    WINDOW peers AS (PARTITION BY side)
), scored AS (
    SELECT *,
        (num_pontos_totais - min(num_pontos_totais) OVER peers)
            / nullif(max(num_pontos_totais) OVER peers - min(num_pontos_totais) OVER peers, 0)
            AS num_score
    FROM points
    WINDOW peers AS (PARTITION BY side)
)
SELECT
    fiscaldocument,
    max(num_valor_nao_pago) FILTER (side = 'before') AS unpaid_before,
    max(num_valor_nao_pago) FILTER (side = 'after') AS unpaid_after,
    max(num_score) FILTER (side = 'before') AS score_before,
    max(num_score) FILTER (side = 'after') AS score_after,
    CASE
        WHEN bool_and(side = 'after') THEN 'new'
        WHEN bool_and(side = 'before') THEN 'gone'
        WHEN count(num_score) < 2 THEN 'unknown'
        WHEN score_after - score_before > 1e-9 THEN 'up'
        WHEN score_before - score_after > 1e-9 THEN 'down'
        ELSE 'same'
    END AS change
FROM scored
GROUP BY fiscaldocument
