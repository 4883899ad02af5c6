WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY platform_number ORDER BY juld, cycle_number) AS seq
    FROM globe_fixes
),
trips AS (
    SELECT a.platform_number, a.seq AS here, b.seq AS there,
        2 * 6371 * asin(least(1, list_distance(a.place, b.place) / 2)) AS km,
        km <= 50 + 100 * abs(a.juld - b.juld) AS possible
    FROM numbered a JOIN numbered b
        ON a.platform_number = b.platform_number AND b.seq BETWEEN a.seq - 15 AND a.seq + 15
),
bridged AS (
    SELECT i.platform_number, i.here AS seq, i.there AS origin, o.there AS goal,
        i.km AS km_from_previous, o.km AS km_to_next
    FROM trips i
    JOIN trips o ON o.platform_number = i.platform_number AND o.here = i.here
    JOIN trips d ON d.platform_number = i.platform_number AND d.here = i.there AND d.there = o.there
    WHERE i.there < i.here AND i.here < o.there AND o.there - i.there <= 6
        AND NOT i.possible AND NOT o.possible AND d.possible
),
outvoted AS (
    SELECT b.* FROM bridged b JOIN trips t
        ON t.platform_number = b.platform_number AND t.here IN (b.seq, b.origin)
    WHERE t.possible AND abs(t.there - b.seq) <= 10
    GROUP BY ALL
    HAVING count_if(t.here = b.seq) <= count_if(t.here = b.origin)
)
SELECT platform_number, cycle_number, f.latitude, f.longitude, km_from_previous, km_to_next
FROM outvoted JOIN numbered USING (platform_number, seq)
JOIN fixes f USING (platform_number, cycle_number)
QUALIFY row_number() OVER (PARTITION BY platform_number, seq ORDER BY origin DESC, goal) = 1
