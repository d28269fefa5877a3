SELECT zone_id, zone_kind, outline[n].latitude AS lat1, outline[n].longitude AS lon1,
  outline[n % len(outline) + 1].latitude AS lat2, outline[n % len(outline) + 1].longitude AS lon2
FROM (SELECT *, unnest(generate_series(1, len(outline))) AS n FROM sea_zones)
