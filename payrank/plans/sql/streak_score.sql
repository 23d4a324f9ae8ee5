WITH extended AS (
    SELECT
        fiscaldocument,
        longest_loyalty_months,
        longest_paid_streak,
        current_unpaid_streak,
        scores.num_pontos_totais
            + (longest_loyalty_months - min(longest_loyalty_months) OVER peers)
                / nullif(max(longest_loyalty_months) OVER peers - min(longest_loyalty_months) OVER peers, 0)
            + (longest_paid_streak - min(longest_paid_streak) OVER peers)
                / nullif(max(longest_paid_streak) OVER peers - min(longest_paid_streak) OVER peers, 0)
            + (max(current_unpaid_streak) OVER peers - current_unpaid_streak)
                / nullif(max(current_unpaid_streak) OVER peers - min(current_unpaid_streak) OVER peers, 0)
            AS num_pontos_totais
    FROM customer_score AS scores
    JOIN (
        SELECT fiscaldocument, coalesce(COLUMNS('^(longest|current)_'), 0)
        FROM customer_score LEFT JOIN payment_streaks USING (fiscaldocument)
    ) USING (fiscaldocument)
    WINDOW peers AS ()
)
SELECT *,
    (num_pontos_totais - min(num_pontos_totais) OVER peers)
        / nullif(max(num_pontos_totais) OVER peers - min(num_pontos_totais) OVER peers, 0)
        AS num_score
FROM extended
WINDOW peers AS ()
