WITH tenures AS (
    SELECT fiscaldocument, (max(dt_transacao) - min(dt_transacao))::INTEGER AS tenure_days
    FROM billing_transactions
    GROUP BY fiscaldocument
), extended AS (
    SELECT
        fiscaldocument,
        num_ltv,
        tenure_days,
        (num_ltv - min(num_ltv) OVER peers)
            / nullif(max(num_ltv) OVER peers - min(num_ltv) OVER peers, 0) AS ltv_points,
        (tenure_days - min(tenure_days) OVER peers)
            / nullif(max(tenure_days) OVER peers - min(tenure_days) OVER peers, 0)
            AS tenure_points,
        scores.num_pontos_totais + ltv_points + tenure_points AS num_pontos_totais
    FROM customer_score AS scores
    JOIN tenures USING (fiscaldocument)
    LEFT JOIN (SELECT * FROM financial_health WHERE isfinite(num_ltv)) USING (fiscaldocument)
    WINDOW peers AS ()
)
SELECT *,
    (num_pontos_totais - min(num_pontos_totais) OVER peers)
        / nullif(max(num_pontos_totais) OVER peers - min(num_pontos_totais) OVER peers, 0)
        AS num_score
FROM extended
WINDOW peers AS ()
