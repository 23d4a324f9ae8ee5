WITH bills AS (
    SELECT DISTINCT fiscaldocument, dt_transacao, id_transacao, is_paid, is_unpaid
    FROM classified_bills
    WHERE fiscaldocument IS NOT NULL AND dt_transacao BETWEEN DATE '2010-01-01' AND DATE '2023-09-30'
), months AS (
    SELECT fiscaldocument, ago, ago - row_number() OVER (PARTITION BY fiscaldocument ORDER BY ago) AS run
    FROM (SELECT DISTINCT fiscaldocument, date_diff('month', dt_transacao, DATE '2023-09-30') AS ago FROM bills)
), loyalty AS (
    SELECT fiscaldocument, max(length)::INTEGER AS longest_loyalty_months,
        coalesce(max(length) FILTER (latest = 0), 0)::INTEGER AS current_loyalty_months
    FROM (SELECT fiscaldocument, run, count(*) AS length, min(ago) AS latest FROM months GROUP BY ALL)
    GROUP BY fiscaldocument
), numbered AS (
    -- The bills of one streak are followed by equally many of the other kind.
    SELECT fiscaldocument, is_paid,
        row_number() OVER (PARTITION BY fiscaldocument ORDER BY dt_transacao DESC, id_transacao DESC)
            - row_number() OVER (PARTITION BY fiscaldocument, is_paid ORDER BY dt_transacao DESC, id_transacao DESC)
            AS others_after
    FROM bills
    WHERE is_paid OR is_unpaid
), streaks AS (
    SELECT fiscaldocument, is_paid, others_after, count(*) AS length FROM numbered GROUP BY ALL
)
SELECT fiscaldocument, longest_loyalty_months, current_loyalty_months,
    coalesce(max(length) FILTER (is_paid), 0) AS longest_paid_streak,
    coalesce(max(length) FILTER (NOT is_paid), 0) AS longest_unpaid_streak,
    coalesce(max(length) FILTER (NOT is_paid AND others_after = 0), 0) AS current_unpaid_streak
FROM loyalty LEFT JOIN streaks USING (fiscaldocument)
GROUP BY ALL
