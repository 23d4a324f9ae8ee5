WITH ranked AS (
    SELECT
        fiscaldocument,
        num_score,
        1 + 10 * (rank() OVER (ORDER BY round(num_score, 9) DESC) - 1) // count(*) OVER () AS decile
    FROM score_history
    WHERE as_of = DATE '2022-12-31' AND num_score IS NOT NULL
), later AS (
    SELECT fiscaldocument, count(*) AS bills, count(*) FILTER (is_unpaid) AS unpaid
    FROM classified_bills
    WHERE dt_transacao BETWEEN DATE '2023-01-01' AND DATE '2023-09-30'
    GROUP BY fiscaldocument
)
SELECT
    decile::INTEGER AS decile,
    count(*) AS customers,
    avg(num_score) AS mean_score,
    coalesce(sum(bills), 0)::BIGINT AS later_bills,
    coalesce(sum(unpaid), 0)::BIGINT AS later_unpaid_bills,
    later_unpaid_bills / nullif(later_bills, 0) AS later_unpaid_share
FROM ranked
LEFT JOIN later USING (fiscaldocument)
GROUP BY decile
