WITH minutes AS (
  SELECT mmsi, to_timestamp(60 * unnest(generate_series(
    ceil(epoch(segment_start) / 60)::BIGINT, floor(epoch(segment_end) / 60)::BIGINT))) AS minute_ts
  FROM track_segments
), placed AS (
  SELECT minute_ts, f.*, (epoch(minute_ts) - epoch(prev_ts)) / dt AS part
  FROM minutes m ASOF JOIN segmented_fixes f ON m.mmsi = f.mmsi AND m.minute_ts <= f.ts
)
SELECT mmsi, minute_ts, segment_start,
  if(minute_ts = ts, latitude, prev_lat + (latitude - prev_lat) * part) AS latitude,
  if(minute_ts = ts, longitude,
    (prev_lon + ((longitude - prev_lon + 540) % 360 - 180) * part + 540) % 360 - 180) AS longitude,
  minute_ts != ts AS interpolated
FROM placed
