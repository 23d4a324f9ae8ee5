WITH bills AS (
    SELECT DISTINCT fiscaldocument, dt_transacao, id_transacao, is_paid, amount
    FROM classified_bills
    WHERE fiscaldocument IS NOT NULL AND (is_paid OR is_unpaid)
        AND dt_transacao BETWEEN DATE '2010-01-01' AND DATE '2023-09-30'
), numbered AS (
    SELECT *, row_number() OVER in_order AS place, lead(dt_transacao) OVER in_order AS next_date,
        row_number() OVER (PARTITION BY fiscaldocument, is_paid ORDER BY dt_transacao, id_transacao)
            AS place_in_kind
    FROM bills
    WINDOW in_order AS (PARTITION BY fiscaldocument ORDER BY dt_transacao, id_transacao)
)
-- The bills of one spell come after equally many of the other kind.
SELECT fiscaldocument, first(id_transacao ORDER BY place) AS first_bill, is_paid,
    min(dt_transacao) AS first_date, max(dt_transacao) AS last_date,
    first(next_date ORDER BY place DESC) AS ended_on,
    count(*) AS bills, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM numbered
GROUP BY fiscaldocument, is_paid, place - place_in_kind
