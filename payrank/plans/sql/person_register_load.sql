SELECT
    nationalid AS fiscaldocument,
    sum(copies)::BIGINT AS row_count,
    count(*) AS version_count,
    CASE
        WHEN coalesce(trim(nationalid, ' '), '') = '' THEN 'no_key'
        WHEN count(*) > 1 THEN 'conflict'
        ELSE 'accepted'
    END AS outcome
FROM (SELECT *, count(*) AS copies FROM person_raw GROUP BY ALL)
GROUP BY nationalid
