SELECT row_number() OVER (ORDER BY e.place) AS episode_rank, e.mmsi_a, e.mmsi_b, start_ts,
  a.vessel_name AS name_a, b.vessel_name AS name_b, e.event_timestamp AS closest_ts, e.separation_m AS min_separation_m
FROM episode_closest_pairs e
JOIN encounter_support s ON s.place = e.place AND s.supported
JOIN vessel_directory a ON a.mmsi = e.mmsi_a AND a.vessel_type NOT IN ('tug', 'pilot', 'sar')
JOIN vessel_directory b ON b.mmsi = e.mmsi_b AND b.vessel_type NOT IN ('tug', 'pilot', 'sar')
ANTI JOIN places_in_zones z
  ON z.latitude = e.event_latitude AND z.longitude = e.event_longitude AND z.zone_kind IN ('harbour', 'anchorage')
