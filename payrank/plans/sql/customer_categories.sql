SELECT
    fiscaldocument,
    coalesce(min(nm_genero), 'NA') AS nm_genero,
    CASE
        WHEN min(num_idade) BETWEEN 0 AND 29 THEN '0-29'
        WHEN min(num_idade) BETWEEN 30 AND 44 THEN '30-44'
        WHEN min(num_idade) BETWEEN 45 AND 59 THEN '45-59'
        WHEN min(num_idade) >= 60 THEN '60+'
        ELSE 'NA'
    END AS age_band,
    coalesce(min(upper(nm_uf)), 'NA') AS nm_uf,
    coalesce(min(nfc_normalize(upper(nm_possui_dividas_mercado))), 'NA') AS market_debt
FROM person_wide
LEFT JOIN financial_health USING (fiscaldocument)
WHERE fiscaldocument IN (SELECT fiscaldocument FROM billing_transactions)
GROUP BY fiscaldocument
