WITH ais_reports AS (
  SELECT * FROM on_time_reports
), last_heard AS (
  SELECT *
  FROM ({valid_positions})
  QUALIFY count(*) OVER (PARTITION BY mmsi ORDER BY epoch(ts) RANGE BETWEEN 1 FOLLOWING AND 1800 FOLLOWING) = 0
)
SELECT mmsi, ts AS last_ts, to_timestamp(epoch(ts) + 1800) AS alert_ts, latitude, longitude
FROM last_heard
WHERE sog BETWEEN 0.6 AND 75 AND alert_ts < TIMESTAMPTZ '2022-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY latitude, longitude) = 1
