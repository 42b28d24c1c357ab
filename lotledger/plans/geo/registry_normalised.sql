WITH pieces AS (
    SELECT civic_number, std_street,
           CASE WHEN std_street LIKE '%PLACE' THEN std_street[:-6] || 'PL'
                WHEN std_street LIKE '%SQUARE' THEN std_street[:-7] || 'SQ'
                WHEN std_street LIKE '%AV' THEN std_street || 'E'
                ELSE std_street END AS short,
           [if(regexp_full_match(trim(piece), '[+-]?(\d+\.?\d*|\.\d+)'),
               try_cast(piece AS DOUBLE), NULL)
            FOR piece IN string_split(geo_point_2d, ', ')] AS numbers
    FROM address_registry
    WHERE std_street IS NOT NULL
)
SELECT civic_number, std_street,
       if(short[1:2] IN ('W ', 'E '), short[3:] || ' ' || short[1], short) AS street_name,
       numbers[1] AS lat, numbers[2] AS lon
FROM pieces
