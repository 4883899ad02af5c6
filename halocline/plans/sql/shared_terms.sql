WITH
checkpoint_now AS (
    SELECT coalesce(arg_max(progress, seq), '00000000000000') AS progress FROM progress_log
),
raw_lines AS (
    SELECT index_url, NULL::VARCHAR AS modified, byte_offset AS place, line FROM global_index
    UNION ALL
    SELECT index_url, modified, generate_subscripts(lines, 1),
        regexp_replace(unnest(lines), '\r$', '')
    FROM (SELECT *, string_split(coalesce(content, ''), chr(10)) AS lines FROM weekly_indexes)
),
headed_lines AS (
    SELECT *,
        min(place) FILTER (line <> '' AND line[1] <> '#') OVER own_index AS columns_at,
        arg_min(line, place) FILTER (line <> '' AND line[1] <> '#') OVER own_index AS column_line,
        arg_min(line, place) FILTER (line[1] = '#' AND contains(line, '# FTP root number 1'))
            OVER own_index AS root_comment
    FROM raw_lines
    WINDOW own_index AS (PARTITION BY index_url, modified)
),
index_lines AS (
    SELECT index_url, modified, place, line,
        string_split(line, ',') AS fields,
        string_split(column_line, ',') AS column_names,
        CASE WHEN line = '' THEN 'empty' WHEN line[1] = '#' THEN 'comment'
            WHEN place = columns_at THEN 'columns' ELSE 'data' END AS kind,
        nullif(regexp_replace(
            regexp_extract(root_comment, '(?s): (.*)', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
        ), '') AS root
    FROM headed_lines
),
entries AS (
    SELECT index_url, modified, place, fields,
        root || '/' || fields[1] AS path,
        string_split(fields[1], '/')[-1] AS file_name,
        fields[8] AS date_update,
        CASE WHEN regexp_full_match(fields[2], '[0-9]{12}[0-5][0-9]') AND fields[2] >= '0001'
            THEN try_strptime(fields[2], '%Y%m%d%H%M%S') END AS measured_at,
        CASE WHEN regexp_full_match(fields[8], '[0-9]{12}[0-5][0-9]') AND fields[8] >= '0001'
            THEN try_strptime(fields[8], '%Y%m%d%H%M%S') END AS updated_at
    FROM index_lines
    WHERE kind = 'data' AND root IS NOT NULL AND len(fields) = 8 AND fields[1] <> ''
        AND regexp_full_match(fields[8], '[0-9]{14}')
),
global_entries AS (SELECT * FROM entries WHERE modified IS NULL),
weekly_entries AS (SELECT * FROM entries WHERE modified IS NOT NULL),
records AS (
    SELECT *,
        CASE WHEN juld >= 0 AND juld < 999999
            THEN TIMESTAMP '1950-01-01' + to_seconds(round(juld * 86400)::BIGINT) END
                AS observed_at,
        latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AS has_position,
        -- The position as map cells take it: the north pole just below 90, and 180 as -180.
        least(latitude, 89.5) AS map_lat,
        CASE WHEN longitude = 180 THEN -180 ELSE longitude END AS map_lon,
        list_max(list_filter(pres, lambda p: p BETWEEN 0 AND 12000)) AS max_pres
    FROM stored_profiles
),
current_profiles AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY platform_number, cycle_number ORDER BY date_update DESC, record_id DESC
    ) = 1
),
fixes AS (SELECT * FROM current_profiles WHERE observed_at IS NOT NULL AND has_position),
levels AS (
    SELECT platform_number, cycle_number, (i - 1)::INTEGER AS level,
        CASE WHEN pres[i] BETWEEN 0 AND 12000 THEN pres[i] END AS pres,
        CASE WHEN temp[i] BETWEEN -2.5 AND 40 THEN temp[i] END AS temp,
        CASE WHEN psal[i] BETWEEN 2 AND 41 THEN psal[i] END AS psal
    FROM (SELECT *, generate_subscripts(pres, 1) AS i FROM current_profiles)
),
points AS (
    SELECT platform_number, cycle_number, quantity, pres, arg_min(value, level) AS value
    FROM (
        SELECT *, 'temp' AS quantity, temp AS value FROM levels
        UNION ALL
        SELECT *, 'psal', psal FROM levels
    )
    WHERE pres IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
brackets AS (
    SELECT platform_number, cycle_number, quantity, target,
        max(pres) FILTER (pres <= target) AS p0, arg_max(value, pres) FILTER (pres <= target) AS v0,
        min(pres) FILTER (pres >= target) AS p1, arg_min(value, pres) FILTER (pres >= target) AS v1
    FROM (SELECT *, unnest([10, 20, 50, 100, 200, 500, 1000, 1500, 2000]) AS target FROM points)
    GROUP BY ALL
),
interpolated AS (
    SELECT platform_number, cycle_number, target AS pres,
        max(value) FILTER (quantity = 'temp') AS temp,
        max(value) FILTER (quantity = 'psal') AS psal
    FROM (
        SELECT *, CASE
            WHEN p0 = p1 THEN v0 ELSE v0 + (v1 - v0) * (target - p0) / (p1 - p0) END AS value
        FROM brackets
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
),
surface_fixes AS (
    SELECT fixes.*, interpolated.temp AS surface_temp, month(observed_at)::INTEGER AS month
    FROM fixes JOIN interpolated USING (platform_number, cycle_number)
    WHERE interpolated.pres = 10 AND interpolated.temp IS NOT NULL
),
globe_fixes AS (
    SELECT platform_number, cycle_number, juld, [
        cos(radians(latitude)) * cos(radians(longitude)),
        cos(radians(latitude)) * sin(radians(longitude)),
        sin(radians(latitude))
    ] AS place
    FROM fixes
),
contemporaries AS (
    SELECT a.platform_number AS platform_a, a.cycle_number AS cycle_a,
        b.platform_number AS platform_b, b.cycle_number AS cycle_b,
        2 * 6371 * atan2(
            list_distance(a.place, b.place),
            list_distance(a.place, [-b.place[1], -b.place[2], -b.place[3]])
        ) AS distance_km,
        abs(a.juld - b.juld) AS days_apart
    FROM globe_fixes a JOIN globe_fixes b ON b.juld BETWEEN a.juld - 11 AND a.juld + 11
    WHERE a.platform_number <> b.platform_number AND abs(a.juld - b.juld) <= 10
)
