-- Shared building blocks of the queries' SQL statements (DuckDB dialect), one CTE list.
-- Each query file holds the final SELECT that runs over these CTEs.
deduped AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY scrape_page ASC, seq DESC) AS _rn
    FROM raw_listings
  ) WHERE _rn = 1
),
distinct_rows AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY seq) AS _rn FROM raw_listings
  ) WHERE _rn = 1
),
stations_ok AS (
  SELECT lat AS s_lat, lng AS s_lng FROM metro_stations
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat <> 0 AND lng <> 0
),
deduped_km AS (
  SELECT d.url,
    CASE WHEN d.lat IS NULL OR d.lng IS NULL THEN NULL ELSE
      round_even(min(2 * 6371.0 * asin(sqrt(least(
        pow(sin(radians(s.s_lat - d.lat) / 2), 2)
        + cos(radians(d.lat)) * cos(radians(s.s_lat)) * pow(sin(radians(s.s_lng - d.lng) / 2), 2), 1.0)))) * 100, 0) / 100
    END AS metro_km
  FROM deduped d LEFT JOIN stations_ok s ON TRUE
  GROUP BY d.url, d.lat, d.lng
),
c_banded AS (
  SELECT * EXCLUDE (deposit, total_floors) FROM deduped
  WHERE price BETWEEN 5000 AND 1000000 AND area_sqft BETWEEN 150 AND 10000
),
c_floor AS (SELECT median(floor) AS floor_fill FROM c_banded),
c_filled AS (
  SELECT b.* REPLACE (
      coalesce(b.bhk, CAST(least(greatest(round_even(b.area_sqft / 450.0, 0), 1), 6) AS INTEGER)) AS bhk,
      coalesce(b.floor, f.floor_fill) AS floor,
      lower(regexp_replace(b.furnishing, '\A[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')) AS furnishing,
      array_to_string(list_transform(regexp_extract_all(
        regexp_replace(b.locality, '\A[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'),
        '\p{L}+|\P{L}+'),
        lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS locality
    ),
    CAST(b.floor IS NULL AS INTEGER) AS floor_missing,
    round_even(b.price / b.area_sqft * 10, 0) / 10 AS rent_per_sqft
  FROM c_banded b, c_floor f
),
cleaned AS (
  SELECT f.seq, f.scrape_page, f.scraped_at, f.source, f.locality, f.city, f.bhk, f.price, f.price_unit,
         f.area_sqft, f.floor, f.furnishing, f.url, f.scraped_locality, f.lat, f.lng, f.location_exact,
         f.floor_missing, f.rent_per_sqft, k.metro_km
  FROM c_filled f JOIN deduped_km k USING (url)
  WHERE f.rent_per_sqft BETWEEN 20 AND 600
),
loc_profile AS (
  SELECT locality, count(*) AS n_listings, median(CAST(price AS DOUBLE)) AS median_rent,
         median(rent_per_sqft) AS median_rent_per_sqft,
         round_even(sum(CAST(round(metro_km * 100) AS BIGINT)) / count(metro_km), 0) / 100 AS avg_metro_km
  FROM cleaned WHERE locality IS NOT NULL GROUP BY locality
),
loc_edges AS (
  SELECT quantile_cont(median_rent_per_sqft, 1 / 3) AS t1, quantile_cont(median_rent_per_sqft, 2 / 3) AS t2
  FROM loc_profile
),
localities AS (
  SELECT p.*,
    CASE WHEN round_even(p.median_rent_per_sqft * 1e6, 0) / 1e6 <= round_even(e.t1 * 1e6, 0) / 1e6 THEN 'budget'
         WHEN round_even(p.median_rent_per_sqft * 1e6, 0) / 1e6 <= round_even(e.t2 * 1e6, 0) / 1e6 THEN 'mid'
         ELSE 'premium' END AS tier
  FROM loc_profile p, loc_edges e
),
loo AS (
  SELECT a.url, a.locality, a.rent_per_sqft,
    (SELECT median(b.rent_per_sqft) FROM cleaned b WHERE b.locality = a.locality AND b.url <> a.url) AS median_rps_loo
  FROM cleaned a
),
f_raw AS (
  SELECT c.url, ln(1 + CAST(c.price AS DOUBLE)) AS log_price, ln(1 + c.area_sqft) AS log_area,
         CAST(c.bhk AS DOUBLE) AS bhk, CAST(c.floor AS DOUBLE) AS floor, CAST(c.floor_missing AS DOUBLE) AS floor_missing,
         CAST(c.metro_km AS DOUBLE) AS metro_km, o.median_rps_loo, c.furnishing, l.tier
  FROM cleaned c JOIN loo o USING (url) LEFT JOIN localities l ON c.locality = l.locality
  WHERE c.price IS NOT NULL AND c.area_sqft IS NOT NULL
),
f_fill AS (
  SELECT median(log_area) AS log_area, median(bhk) AS bhk, median(floor) AS floor, median(floor_missing) AS floor_missing,
         median(metro_km) AS metro_km, median(median_rps_loo) AS median_rps_loo
  FROM f_raw
),
features AS (
  SELECT r.url, r.log_price,
    coalesce(r.log_area, f.log_area) AS log_area, coalesce(r.bhk, f.bhk) AS bhk, coalesce(r.floor, f.floor) AS floor,
    coalesce(r.floor_missing, f.floor_missing) AS floor_missing, coalesce(r.metro_km, f.metro_km) AS metro_km,
    coalesce(r.median_rps_loo, f.median_rps_loo) AS median_rps_loo,
    coalesce(r.furnishing, 'unknown') AS furnishing, coalesce(r.tier, 'unknown') AS tier
  FROM f_raw r, f_fill f
),
sel_elements AS (
  SELECT e.* FROM map_elements e JOIN cities c USING (city_slug)
  WHERE coalesce(regexp_full_match(e.tags['network'], c.network_pattern), false)
    AND (
      (e.type = 'node' AND e.tags['railway'] IN ('station', 'subway_entrance')
        AND e.lat BETWEEN c.south AND c.north AND e.lon BETWEEN c.west AND c.east)
      OR (e.type = 'relation' AND e.tags['route'] IN ('subway', 'monorail')
        AND coalesce(list_bool_or(list_transform(e.members, lambda m: coalesce(list_bool_or(list_transform(m.geometry,
              lambda p: p.lat BETWEEN c.south AND c.north AND p.lon BETWEEN c.west AND c.east)), false))), false))
    )
),
ward_codes AS (
  SELECT w.pos, w.city_slug, w.geometry,
    upper(regexp_replace(coalesce(w.properties['name'], ''), '\A[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')) AS code
  FROM ward_features w
),
ward_match AS (
  SELECT c.*, (
      SELECT r.priority FROM ward_risk r
      WHERE r.code = c.code OR starts_with(c.code, r.code) OR starts_with(r.code, c.code)
      ORDER BY CASE WHEN r.code = c.code THEN 0 ELSE 1 END, r.priority LIMIT 1) AS match_priority
  FROM ward_codes c
),
wards AS (
  SELECT m.pos, m.city_slug, m.code, coalesce(r.risk, 'medium') AS flood_risk, lv.color AS flood_color,
         lv.label AS flood_label, coalesce(r.label, m.code) AS ward_label,
         coalesce(r.notes, '') AS flood_notes, m.geometry
  FROM ward_match m LEFT JOIN ward_risk r ON r.priority = m.match_priority
  LEFT JOIN risk_levels lv ON lv.risk = coalesce(r.risk, 'medium')
)
