-- uses: address_prices, nearby_addresses
WITH RECURSIVE links AS (
    SELECT * FROM nearby_addresses
    WHERE distance_km <= 0.06 AND avg_price >= 3000000 AND other_price >= 3000000
),
reached(civic_number, street_name, anchor_number, anchor_street) AS (
    SELECT civic_number, street_name, civic_number, street_name FROM links
    UNION
    SELECT other_number, other_street, anchor_number, anchor_street
    FROM reached JOIN links USING (civic_number, street_name)
    WHERE (anchor_street, anchor_number) < (other_street, other_number)
),
members AS (
    SELECT * FROM reached
    QUALIFY row_number() OVER (
        PARTITION BY civic_number, street_name ORDER BY anchor_street, anchor_number
    ) = 1
)
SELECT civic_number, street_name, anchor_street, anchor_number,
       count(*) OVER pocket AS n_addresses, (sum(total_price) OVER pocket)::BIGINT AS cluster_value
FROM members JOIN address_prices USING (civic_number, street_name)
WINDOW pocket AS (PARTITION BY anchor_street, anchor_number)
