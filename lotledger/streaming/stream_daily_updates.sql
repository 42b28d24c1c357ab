-- uses: priced_updates
WITH upserts AS (
    SELECT *, received_at > issued_at + INTERVAL 168 HOURS AS late
    FROM priced_updates
    WHERE change_type = 'upsert' AND property_postal_code <> ''
)
SELECT issued_at::DATE AS issue_date, left(property_postal_code, 3) AS fsa,
       count(*) FILTER (NOT late) AS n_on_time, count(*) FILTER (late) AS n_late,
       avg(price) FILTER (NOT late) AS avg_price
FROM upserts
GROUP BY ALL
