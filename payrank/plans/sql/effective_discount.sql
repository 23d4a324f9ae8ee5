WITH manual AS (
    SELECT fiscaldocument, num_taxa AS manual_rate
    FROM discount_overrides
    WHERE num_taxa IS NULL OR (isfinite(num_taxa) AND num_taxa BETWEEN 0 AND 1)
    QUALIFY row_number() OVER (
        PARTITION BY fiscaldocument ORDER BY ts_ajuste DESC, id_ajuste DESC
    ) = 1
)
SELECT
    fiscaldocument, nm_segmento, suggested_rate, manual_rate,
    coalesce(manual_rate, suggested_rate, 0) AS rate,
    CASE
        WHEN manual_rate IS NOT NULL THEN 'manual'
        WHEN suggested_rate IS NOT NULL THEN 'suggested'
        ELSE 'none'
    END AS rate_source,
    greatest(num_valor_nao_pago, 0) AS debt,
    debt * (1 - rate) AS offer_amount
FROM suggested_discount
JOIN customer_score USING (fiscaldocument)
LEFT JOIN manual USING (fiscaldocument)
