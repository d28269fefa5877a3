WITH days AS (
  SELECT (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date, count(*) AS n_encounters,
    count(*) FILTER (supported) AS n_supported, min(place) FILTER (supported) AS place
  FROM encounter_support
  GROUP BY ALL
)
SELECT event_date, n_encounters, n_supported, mmsi_a, mmsi_b, event_timestamp, time_gap_seconds, separation_m
FROM days LEFT JOIN encounter_ranking USING (place)
