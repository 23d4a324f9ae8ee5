WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), vocabulary AS MATERIALIZED (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS usual
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, usual, count(doc) AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS share
    FROM counts
), findings AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
           coalesce(sum(abs(own.share - theirs.share)), 0) AS value
    FROM sources one
    JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares own ON own.lang = one.lang AND own.source = one.source
    LEFT JOIN shares theirs ON theirs.lang = one.lang AND theirs.source = other.source AND theirs.term = own.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, share - usual FROM shares WHERE n > 0 AND share > usual
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
