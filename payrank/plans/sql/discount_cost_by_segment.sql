SELECT
    nm_segmento, rate_source,
    count(*) AS debtors,
    sum(debt) AS total_debt,
    sum(debt * rate) AS discount_cost,
    sum(offer_amount) AS offer_total,
    sum(debt * coalesce(suggested_rate, 0)) AS suggested_cost,
    discount_cost / total_debt AS weighted_rate
FROM effective_discount
WHERE debt > 0
GROUP BY nm_segmento, rate_source
