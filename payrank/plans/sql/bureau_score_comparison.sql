SELECT
    floor(num_score_serasa / 100)::BIGINT * 100 AS bureau_band,
    market_debt,
    count(*) AS customers,
    avg(num_score) AS mean_score,
    avg(num_ltv) FILTER (isfinite(num_ltv)) AS mean_ltv,
    sum(num_transacoes_nao_paga) / sum(num_transacoes) AS unpaid_share
FROM customer_score
JOIN customer_categories USING (fiscaldocument)
LEFT JOIN financial_health USING (fiscaldocument)
GROUP BY ALL
