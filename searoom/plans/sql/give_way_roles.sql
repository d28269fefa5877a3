-- Bearings are worked out in each vessel's own frame, from the other's velocity as seen along and across its course.
WITH turned AS (
  SELECT *, if(relative_speed_kn > 0, radians(cog_b - cog_a), NULL) AS turn
  FROM episode_closest_pairs JOIN encounter_geometry USING (mmsi_a, mmsi_b, start_ts)
)
SELECT mmsi_a, mmsi_b, start_ts,
  (round(degrees(atan2(-sog_b * sin(turn), sog_a - sog_b * cos(turn))) * 100) + 36000) % 36000 / 100 AS bearing_a_deg,
  (round(degrees(atan2(sog_a * sin(turn), sog_b - sog_a * cos(turn))) * 100) + 36000) % 36000 / 100 AS bearing_b_deg,
  CASE WHEN turn IS NULL THEN 'unknown' WHEN course_diff_deg > 170 THEN 'head_on'
    WHEN least(abs(bearing_a_deg - 180), abs(bearing_b_deg - 180)) < 67.5 THEN 'overtaking'
    ELSE 'crossing' END AS rule,
  CASE rule WHEN 'overtaking' THEN if(sog_a > sog_b, mmsi_a, mmsi_b)
    WHEN 'crossing' THEN if(sin(turn) < 0, mmsi_a, mmsi_b) END AS give_way_mmsi
FROM turned
