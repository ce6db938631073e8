SELECT lv.severity, lv.risk, count(w.pos) AS n_wards
FROM risk_levels lv LEFT JOIN wards w ON w.flood_risk = lv.risk GROUP BY lv.severity, lv.risk ORDER BY lv.severity
