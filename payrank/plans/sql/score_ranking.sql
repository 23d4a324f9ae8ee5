SELECT
    fiscaldocument,
    num_score,
    CASE WHEN num_score IS NOT NULL THEN
        rank() OVER (ORDER BY round(num_score, 9) DESC NULLS LAST)
    END AS score_rank,
    (1 + 10 * (score_rank - 1) // nullif(count(num_score) OVER (), 0))::INTEGER AS decile
FROM customer_score
