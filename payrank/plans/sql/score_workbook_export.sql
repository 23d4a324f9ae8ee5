-- A sheet cannot tell the empty text, or NA, from a missing value.
SELECT * REPLACE (nullif(nullif(fiscaldocument, ''), 'NA') AS fiscaldocument) FROM customer_score
