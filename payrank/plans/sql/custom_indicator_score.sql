SELECT *,
    (num_pontos_totais - min(num_pontos_totais) OVER peers)
        / nullif(max(num_pontos_totais) OVER peers - min(num_pontos_totais) OVER peers, 0)
        AS num_score
FROM (
    SELECT
        fiscaldocument,
        count(points) AS indicators_used,
        coalesce(sum(points ORDER BY nm_indicador), 0) AS num_pontos_totais
    FROM customer_score
    LEFT JOIN custom_indicator_points USING (fiscaldocument)
    GROUP BY fiscaldocument
)
WINDOW peers AS ()
