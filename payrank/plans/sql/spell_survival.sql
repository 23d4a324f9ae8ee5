WITH lengths AS (
    SELECT is_paid, bills, count(*) AS spells, count(ended_on) AS ended FROM payment_spells GROUP BY ALL
), risks AS (
    SELECT *, ended + (
        SELECT coalesce(sum(spells), 0)::BIGINT FROM lengths AS longer
        WHERE longer.is_paid = own.is_paid AND longer.bills > own.bills
    ) AS at_risk
    FROM lengths AS own
)
SELECT *, ended / nullif(at_risk, 0) AS end_rate,
    product(1 - ended / greatest(at_risk, 1)) OVER (PARTITION BY is_paid ORDER BY bills) AS survival
FROM risks
