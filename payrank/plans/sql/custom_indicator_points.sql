WITH measured AS (
    SELECT
        scores.fiscaldocument,
        nm_indicador,
        fl_maior_melhor,
        CASE nm_medida
            WHEN 'count' THEN count(id_transacao)::DOUBLE
            WHEN 'sum' THEN coalesce(sum(amount), 0)::DOUBLE
            WHEN 'mean' THEN avg(amount)::DOUBLE
            WHEN 'span' THEN (max(dt_transacao) - min(dt_transacao))::DOUBLE
            WHEN 'recency' THEN (DATE '2023-09-30' - max(dt_transacao))::DOUBLE
        END AS value
    FROM customer_score AS scores
    JOIN indicator_specs ON true
    LEFT JOIN classified_bills AS bills
        ON bills.fiscaldocument = scores.fiscaldocument
        AND (nm_status IS NULL OR nfc_normalize(nm_status) = nfc_normalize(nm_status_cobranca))
        AND (num_dias IS NULL OR DATE '2023-09-30' - dt_transacao BETWEEN 0 AND num_dias - 1)
    GROUP BY scores.fiscaldocument, nm_indicador, fl_maior_melhor, nm_medida
)
SELECT
    fiscaldocument,
    nm_indicador,
    value,
    if(fl_maior_melhor, value - min(value) OVER peers, max(value) OVER peers - value)
        / nullif(max(value) OVER peers - min(value) OVER peers, 0) AS points
FROM measured
WINDOW peers AS (PARTITION BY nm_indicador)
