SELECT
    fiscaldocument,
    count(*) FILTER (origin = 'person') AS person_rows,
    count(*) FILTER (origin = 'manual') AS manual_rows,
    count(*) FILTER (origin = 'health') AS health_rows,
    count(*) FILTER (origin = 'billing') AS billing_rows,
    billing_rows > 0 AND person_rows = 0 AND manual_rows = 0 AS is_orphan
FROM (
    SELECT nationalid AS fiscaldocument, 'person' AS origin FROM person_raw
    UNION ALL SELECT fiscaldocument, 'manual' FROM manual_customers
    UNION ALL SELECT fiscaldocument, 'health' FROM financial_health
    UNION ALL SELECT fiscaldocument, 'billing' FROM billing_transactions
)
WHERE fiscaldocument IS NOT NULL
GROUP BY fiscaldocument
