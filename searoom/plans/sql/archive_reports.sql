SELECT * REPLACE (
  CASE WHEN ts LIKE '__/__/____ __:__:__' THEN try_strptime(ts, '%d/%m/%Y %H:%M:%S') AT TIME ZONE 'UTC'
    WHEN regexp_matches(ts, 'T.*(Z|[+-]\d\d:\d\d)$') THEN try_cast(ts AS TIMESTAMPTZ)
    WHEN ts LIKE '____-__-__%' THEN try_cast(ts AS TIMESTAMP) AT TIME ZONE 'UTC' END AS ts,
  CASE WHEN regexp_full_match(mmsi, ' *[+-]?\d+ *') THEN try_cast(mmsi AS BIGINT) END AS mmsi,
  try_cast(latitude AS DOUBLE) AS latitude, try_cast(longitude AS DOUBLE) AS longitude,
  try_cast(sog AS DOUBLE) AS sog, try_cast(cog AS DOUBLE) AS cog, try_cast(heading AS DOUBLE) AS heading)
FROM archive_fields
