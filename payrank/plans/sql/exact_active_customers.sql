-- The exact counts that approx_active_customers estimates.
SELECT
    month_start,
    count(fiscaldocument) AS billing_rows,
    count(DISTINCT fiscaldocument) AS billed_customers,
    count(DISTINCT fiscaldocument) FILTER (is_unpaid) AS unpaid_customers
FROM calendar_months
LEFT JOIN classified_bills
    ON dt_transacao BETWEEN (month_start - INTERVAL 11 MONTH)::DATE AND last_day(month_start)
GROUP BY month_start
