WITH measured AS (
    SELECT
        fiscaldocument,
        count(*) FILTER (is_paid) / nullif(count(*) FILTER (is_paid OR is_unpaid), 0) AS paid_share,
        max(CASE WHEN is_unpaid THEN amount ELSE 0 END)::DOUBLE AS largest_debt,
        (count(*) FILTER (is_unpaid AND DATE '2023-09-30' - dt_transacao BETWEEN 0 AND 364))::DOUBLE
            AS recent_misses
    FROM classified_bills
    WHERE fiscaldocument IN (SELECT nationalid FROM person_raw)
    GROUP BY fiscaldocument
), totalled AS (
    SELECT *,
        coalesce((paid_share - min(paid_share) OVER peers)
            / nullif(max(paid_share) OVER peers - min(paid_share) OVER peers, 0), 0)
        + coalesce((max(largest_debt) OVER peers - largest_debt)
            / nullif(max(largest_debt) OVER peers - min(largest_debt) OVER peers, 0), 0)
        + coalesce((max(recent_misses) OVER peers - recent_misses)
            / nullif(max(recent_misses) OVER peers - min(recent_misses) OVER peers, 0), 0)
        AS num_pontos_totais
    FROM measured
    WINDOW peers AS ()
)
SELECT *,
    (num_pontos_totais - min(num_pontos_totais) OVER peers)
        / nullif(max(num_pontos_totais) OVER peers - min(num_pontos_totais) OVER peers, 0)
        AS num_score
FROM totalled
WINDOW peers AS ()
