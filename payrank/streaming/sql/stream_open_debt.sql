SELECT
    fiscaldocument,
    count(*) AS open_bills,
    coalesce(sum(amount), 0)::DOUBLE AS open_amount,
    min(dt_transacao) AS oldest_date
FROM classified_ledger
WHERE is_unpaid AND fiscaldocument IS NOT NULL
GROUP BY fiscaldocument
