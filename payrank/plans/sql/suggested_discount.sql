SELECT
    fiscaldocument,
    num_score,
    assigned.nm_segmento,
    min(id_regra) AS id_regra,
    arg_min(num_taxa, id_regra) AS suggested_rate
FROM customer_score
JOIN profile_assignment AS assigned USING (fiscaldocument)
LEFT JOIN discount_rules AS rules
    ON rules.nm_segmento = assigned.nm_segmento AND num_score BETWEEN num_score_de AND num_score_ate
GROUP BY ALL
