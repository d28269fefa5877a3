SELECT mmsi, ts,
  (longitude - 14.245) * 111.320 * cos(radians(55.225)) AS x_km, (latitude - 55.225) * 110.574 AS y_km,
  floor(epoch(ts) / 60)::BIGINT AS bucket_t,
  floor(x_km / 0.125)::BIGINT AS bucket_x, floor(y_km / 0.125)::BIGINT AS bucket_y
FROM moving_points
