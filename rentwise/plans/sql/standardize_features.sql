SELECT f.url,
  (f.log_area - s.m_log_area) / CASE WHEN s.s_log_area > 0 THEN s.s_log_area ELSE 1 END AS z_log_area,
  (f.bhk - s.m_bhk) / CASE WHEN s.s_bhk > 0 THEN s.s_bhk ELSE 1 END AS z_bhk,
  (f.floor - s.m_floor) / CASE WHEN s.s_floor > 0 THEN s.s_floor ELSE 1 END AS z_floor,
  (f.floor_missing - s.m_floor_missing) / CASE WHEN s.s_floor_missing > 0 THEN s.s_floor_missing ELSE 1 END AS z_floor_missing,
  (f.metro_km - s.m_metro_km) / CASE WHEN s.s_metro_km > 0 THEN s.s_metro_km ELSE 1 END AS z_metro_km,
  (f.median_rps_loo - s.m_median_rps_loo) / CASE WHEN s.s_median_rps_loo > 0 THEN s.s_median_rps_loo ELSE 1 END AS z_median_rps_loo
FROM features f, (SELECT avg(log_area) AS m_log_area, stddev_pop(log_area) AS s_log_area, avg(bhk) AS m_bhk, stddev_pop(bhk) AS s_bhk, avg(floor) AS m_floor, stddev_pop(floor) AS s_floor, avg(floor_missing) AS m_floor_missing, stddev_pop(floor_missing) AS s_floor_missing, avg(metro_km) AS m_metro_km, stddev_pop(metro_km) AS s_metro_km, avg(median_rps_loo) AS m_median_rps_loo, stddev_pop(median_rps_loo) AS s_median_rps_loo FROM features) s
