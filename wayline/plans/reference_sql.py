"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each constant reads the raw tables registered as views under their own names and
returns the same rows as the job of the same name; tests compare the two.
"""

ISO_RE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
OFFSET_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})$"

_TIMED_SEGMENTS = f"""
WITH t AS (SELECT DISTINCT ON (segment_id) * FROM timeline),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(begin_text, '{ISO_RE}') THEN TRY_CAST(begin_text AS TIMESTAMPTZ) END AS b,
    CASE WHEN regexp_full_match(end_text, '{ISO_RE}') THEN TRY_CAST(end_text AS TIMESTAMPTZ) END AS e
  FROM t
),
v AS (SELECT * FROM p WHERE b IS NOT NULL AND e IS NOT NULL AND e >= b)
"""

ACTIVITY_TIME_SHARE = _TIMED_SEGMENTS + """,
g AS (
  SELECT device_id, activity, count(*) AS segments, sum(epoch(e) - epoch(b)) AS seconds
  FROM v GROUP BY device_id, activity
)
SELECT device_id, activity, segments, seconds,
  CASE WHEN sum(seconds) OVER (PARTITION BY device_id) <> 0
       THEN seconds / sum(seconds) OVER (PARTITION BY device_id) END AS share
FROM g
"""

STAY_DWELL_BY_PLACE = _TIMED_SEGMENTS + """,
s AS (
  SELECT device_id,
    CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude) THEN CAST(floor(latitude * 1000) AS BIGINT) END AS place_y,
    CAST(floor(longitude * 1000) AS BIGINT) AS place_x,
    activity, b, e
  FROM v WHERE longitude IS NOT NULL AND NOT isnan(longitude)
),
m AS (
  SELECT device_id, place_y, place_x, activity,
    row_number() OVER (PARTITION BY device_id, place_y, place_x ORDER BY count(*) DESC, activity ASC) AS r
  FROM s WHERE activity IS NOT NULL GROUP BY device_id, place_y, place_x, activity
)
SELECT s.device_id, s.place_y, s.place_x, count(*) AS visits, sum(epoch(e) - epoch(b)) AS dwell_seconds,
  min(b) AS first_begin, max(e) AS last_end, any_value(m.activity) AS activity
FROM s LEFT JOIN m ON s.device_id = m.device_id AND s.place_y IS NOT DISTINCT FROM m.place_y
  AND s.place_x = m.place_x AND m.r = 1
GROUP BY s.device_id, s.place_y, s.place_x
"""

TIMELINE_CONTINUITY_CHECK = _TIMED_SEGMENTS + """,
o AS (
  SELECT device_id, segment_id, b,
    lag(segment_id) OVER w AS prev_segment_id, lag(e) OVER w AS prev_e
  FROM v WINDOW w AS (PARTITION BY device_id ORDER BY b, segment_id)
)
SELECT device_id, segment_id, prev_segment_id, round(epoch(b) - epoch(prev_e), 3) AS gap_seconds
FROM o WHERE prev_e IS NOT NULL AND b <> prev_e
"""

TRAJECTORY_SCAN = f"""
SELECT point_id, device_id, activity,
  CASE WHEN regexp_full_match(begin_text, '{OFFSET_RE}') THEN try_strptime(begin_text, '%Y-%m-%d %H:%M:%S%z') END AS begin_ts,
  CASE WHEN regexp_full_match(end_text, '{OFFSET_RE}') THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S%z') END AS end_ts,
  longitude, latitude, speed, gps_speed, heading, air_quality, camera_id, incident_type,
  incident_status, incident_description
FROM (SELECT DISTINCT ON (point_id) * FROM trajectory_points)
"""

FLEET_USAGE_BY_VEHICLE_TYPE = """
WITH p AS (SELECT DISTINCT ON (point_id) * FROM trajectory_points),
d AS (SELECT DISTINCT ON (device_id) * FROM devices)
SELECT coalesce(d.vehicle_type, 'private') AS vehicle_type, lower(trim(d.fuel_type)) AS fuel_type,
  count(DISTINCT p.device_id) AS devices, count(*) AS points, avg(p.speed) AS mean_speed
FROM p LEFT JOIN d ON p.device_id = d.device_id
GROUP BY 1, 2
"""

DEVICE_REGISTRY_UPSERT = """
SELECT device_id,
  CASE WHEN vehicle_type IS NULL OR trim(vehicle_type) = '' THEN 'private' ELSE lower(trim(vehicle_type)) END AS vehicle_type,
  trim(make) AS make, trim(model) AS model, model_year,
  CASE WHEN fuel_type IS NULL OR trim(fuel_type) = '' THEN NULL ELSE lower(trim(fuel_type)) END AS fuel_type,
  registered_at
FROM (SELECT DISTINCT ON (device_id) * FROM devices)
"""

NUMBER_RE = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
POINT_RE = rf"^{NUMBER_RE},{NUMBER_RE}(,{NUMBER_RE})?$"

# Half-even rounding of epoch nanoseconds to whole seconds, as microseconds.
_ROUND_NS = """(CASE WHEN ({x} % 1000000000) > 500000000
       OR (({x} % 1000000000) = 500000000 AND ((({x} // 1000000000)) % 2) = 1)
     THEN ({x} // 1000000000) + 1 ELSE ({x} // 1000000000) END) * 1000000"""

BUILD_TRAJECTORY = f"""
WITH t AS (SELECT DISTINCT ON (segment_id) * FROM timeline),
p AS (
  SELECT segment_id, device_id, activity, longitude, latitude,
    CASE WHEN regexp_full_match(begin_text, '{ISO_RE}') THEN TRY_CAST(begin_text AS TIMESTAMPTZ) END AS b,
    CASE WHEN regexp_full_match(end_text, '{ISO_RE}') THEN TRY_CAST(end_text AS TIMESTAMPTZ) END AS e,
    longitude IS NOT NULL AND NOT isnan(longitude) AS is_stay,
    regexp_replace(regexp_replace(coords, '\\s*,\\s*', ',', 'g'), '^\\s+|\\s+$', '', 'g') AS norm
  FROM t
),
v AS (SELECT *, epoch_us(b) * 1000 AS b_ns, epoch_us(e) * 1000 AS e_ns FROM p
      WHERE b IS NOT NULL AND e IS NOT NULL AND e >= b),
stays AS (
  SELECT device_id, segment_id, 0 AS point_idx, 'stay' AS kind, activity, b_ns, e_ns,
    longitude AS lon, latitude AS lat
  FROM v WHERE is_stay
),
paths AS (
  SELECT *, string_split_regex(norm, '\\s+') AS pts FROM v WHERE NOT is_stay AND norm IS NOT NULL AND norm <> ''
),
good AS (
  SELECT * FROM paths WHERE list_bool_and(list_transform(pts, lambda x: regexp_full_match(x, '{POINT_RE}')))
),
pts AS (
  SELECT device_id, segment_id, activity, b_ns, e_ns, len(pts) AS n,
    unnest(range(len(pts))) AS i, unnest(pts) AS pt
  FROM good
),
points AS (
  SELECT device_id, segment_id, CAST(i AS INTEGER) AS point_idx, 'path' AS kind, activity,
    b_ns + i * ((e_ns - b_ns) // n) AS b_ns,
    CASE WHEN i = n - 1 THEN e_ns ELSE b_ns + (i + 1) * ((e_ns - b_ns) // n) END AS e_ns,
    CAST(round(CAST(split_part(pt, ',', 1) AS DECIMAL(38,18)), 6) AS DOUBLE) AS lon,
    CAST(round(CAST(split_part(pt, ',', 2) AS DECIMAL(38,18)), 6) AS DOUBLE) AS lat
  FROM pts
),
u AS (SELECT * FROM stays UNION ALL SELECT * FROM points)
SELECT device_id, segment_id, point_idx,
  CAST(row_number() OVER (PARTITION BY device_id ORDER BY b_ns, segment_id, point_idx) AS INTEGER) AS seq,
  kind, activity,
  make_timestamptz({_ROUND_NS.format(x="b_ns")}) AS begin_ts,
  make_timestamptz({_ROUND_NS.format(x="e_ns")}) AS end_ts,
  lon, lat
FROM u
"""

_PATHS = f"""
WITH t AS (SELECT DISTINCT ON (segment_id) * FROM timeline),
p AS (
  SELECT segment_id, device_id, longitude,
    regexp_replace(regexp_replace(coords, '\\s*,\\s*', ',', 'g'), '^\\s+|\\s+$', '', 'g') AS norm
  FROM t WHERE longitude IS NULL OR isnan(longitude)
),
s AS (SELECT *, string_split_regex(norm, '\\s+') AS pts FROM p WHERE norm IS NOT NULL AND norm <> ''),
good AS (SELECT * FROM s WHERE list_bool_and(list_transform(pts, lambda x: regexp_full_match(x, '{POINT_RE}'))))
"""

PATH_POINTS = _PATHS + """
SELECT segment_id, device_id, CAST(unnest(range(len(pts))) AS INTEGER) AS point_idx,
  CAST(round(CAST(split_part(unnest(pts), ',', 1) AS DECIMAL(38,18)), 6) AS DOUBLE) AS lon,
  CAST(round(CAST(split_part(unnest(pts), ',', 2) AS DECIMAL(38,18)), 6) AS DOUBLE) AS lat,
  CAST(len(pts) AS INTEGER) AS points
FROM good
"""

TIMELINE_REJECTS = f"""
WITH t AS (SELECT DISTINCT ON (segment_id) * FROM timeline),
p AS (
  SELECT segment_id, device_id, coords,
    CASE WHEN regexp_full_match(begin_text, '{ISO_RE}') THEN TRY_CAST(begin_text AS TIMESTAMPTZ) END AS b,
    CASE WHEN regexp_full_match(end_text, '{ISO_RE}') THEN TRY_CAST(end_text AS TIMESTAMPTZ) END AS e,
    longitude IS NOT NULL AND NOT isnan(longitude) AS is_stay,
    regexp_replace(regexp_replace(coords, '\\s*,\\s*', ',', 'g'), '^\\s+|\\s+$', '', 'g') AS norm
  FROM t
),
q AS (
  SELECT *, norm IS NOT NULL AND norm <> '' AND list_bool_and(list_transform(string_split_regex(norm, '\\s+'),
    lambda x: regexp_full_match(x, '{POINT_RE}'))) AS usable
  FROM p
)
SELECT segment_id, device_id,
  CASE WHEN b IS NULL OR e IS NULL THEN 'bad_time'
       WHEN e < b THEN 'end_before_begin'
       WHEN NOT is_stay AND NOT coalesce(usable, false) THEN 'bad_path' END AS reason
FROM q
WHERE b IS NULL OR e IS NULL OR e < b OR (NOT is_stay AND NOT coalesce(usable, false))
"""

TRAJECTORY_START_OVERRIDE = f"""
WITH t AS (SELECT DISTINCT ON (segment_id) segment_id, device_id, begin_text FROM timeline),
p AS (SELECT *, CASE WHEN regexp_full_match(begin_text, '{ISO_RE}') THEN TRY_CAST(begin_text AS TIMESTAMPTZ) END AS b FROM t),
f AS (SELECT DISTINCT ON (device_id) device_id, segment_id FROM p WHERE b IS NOT NULL ORDER BY device_id, b, segment_id),
o AS (
  SELECT p.segment_id, p.device_id, p.begin_text AS old_text,
    CASE WHEN f.segment_id IS NOT NULL
         THEN substr(p.begin_text, 1, 11) || '14:30:00' || substr(p.begin_text, 20) ELSE p.begin_text END AS begin_text
  FROM p LEFT JOIN f ON p.segment_id = f.segment_id
)
SELECT segment_id, device_id, begin_text,
  CASE WHEN regexp_full_match(begin_text, '{ISO_RE}') THEN TRY_CAST(begin_text AS TIMESTAMPTZ) END AS begin_ts,
  begin_text IS DISTINCT FROM old_text AS overridden
FROM o
"""

HOURLY_WEATHER = """
WITH r AS (
  SELECT response_id, requested_at, CAST(floor(request_lat * 10) AS INTEGER) AS cell_y,
    CAST(floor(request_lon * 10) AS INTEGER) AS cell_x, CAST(body AS JSON) -> '$.hourly' AS h
  FROM weather_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(CAST(body AS JSON) -> '$.hourly') = 'OBJECT'
),
x AS (
  SELECT response_id, requested_at, cell_y, cell_x, h, unnest(range(CAST(json_array_length(h -> '$.time') AS INTEGER))) AS k
  FROM r
),
v AS (
  SELECT cell_y, cell_x, response_id, requested_at,
    (strptime(h ->> ('$.time[' || k || ']'), '%Y-%m-%dT%H:%M') AT TIME ZONE 'America/New_York') AS hour_utc,
    TRY_CAST(h ->> ('$.temperature_2m[' || k || ']') AS DOUBLE) AS temperature,
    TRY_CAST(h ->> ('$.relative_humidity_2m[' || k || ']') AS DOUBLE) AS humidity,
    TRY_CAST(h ->> ('$.precipitation[' || k || ']') AS DOUBLE) AS precipitation,
    TRY_CAST(TRY_CAST(h ->> ('$.weather_code[' || k || ']') AS DOUBLE) AS INTEGER) AS weather_code,
    TRY_CAST(h ->> ('$.wind_speed_10m[' || k || ']') AS DOUBLE) AS wind_speed,
    TRY_CAST(h ->> ('$.wind_direction_10m[' || k || ']') AS DOUBLE) AS wind_direction
  FROM x
)
SELECT DISTINCT ON (cell_y, cell_x, hour_utc) cell_y, cell_x, hour_utc, temperature, humidity, precipitation,
  weather_code, wind_speed, wind_direction, response_id
FROM v ORDER BY cell_y, cell_x, hour_utc, requested_at DESC, response_id DESC
"""

WEATHER_DAILY_BY_CELL = """
WITH h AS (""" + HOURLY_WEATHER + """),
d AS (SELECT *, CAST(timezone('America/New_York', hour_utc) AS DATE) AS local_date FROM h),
m AS (
  SELECT cell_y, cell_x, local_date, weather_code,
    row_number() OVER (PARTITION BY cell_y, cell_x, local_date ORDER BY count(*) DESC, weather_code) AS r
  FROM d WHERE weather_code IS NOT NULL GROUP BY cell_y, cell_x, local_date, weather_code
)
SELECT d.cell_y, d.cell_x, d.local_date, count(*) AS hours, min(temperature) AS min_temperature,
  max(temperature) AS max_temperature, avg(temperature) AS mean_temperature,
  sum(precipitation) AS total_precipitation, count(*) FILTER (WHERE precipitation > 0) AS wet_hours,
  any_value(m.weather_code) AS dominant_code
FROM d LEFT JOIN m ON d.cell_y = m.cell_y AND d.cell_x = m.cell_x AND d.local_date = m.local_date AND m.r = 1
GROUP BY d.cell_y, d.cell_x, d.local_date
"""
