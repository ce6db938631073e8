WITH n AS (
  SELECT city_slug, pos, lat, lon AS lng,
    CASE WHEN coalesce(tags['name'], '') <> '' THEN tags['name'] ELSE tags['name:en'] END AS raw_name,
    CASE WHEN map_contains(tags, 'line') THEN tags['line'] ELSE tags['lines'] END AS line_text
  FROM sel_elements WHERE type = 'node' AND coalesce(tags['railway'], '') <> 'subway_entrance'
),
s AS (
  SELECT *, regexp_replace(raw_name, '\A[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS name
  FROM n WHERE coalesce(raw_name, '') <> ''
),
k AS (SELECT *, row_number() OVER (PARTITION BY city_slug, lower(name) ORDER BY pos) AS rn FROM s WHERE name <> ''),
station_rows AS (
SELECT city_slug, name, lat, lng, lines, len(lines) > 1 AS is_interchange, pos FROM (
  SELECT city_slug, name, lat, lng, pos,
    list_filter(list_transform(string_split(coalesce(line_text, ''), ';'), lambda x: regexp_replace(x, '\A[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')), lambda x: x <> '') AS lines
  FROM k WHERE rn = 1
)
),
rels AS (
  SELECT city_slug, pos,
    CASE WHEN coalesce(tags['ref'], '') <> '' THEN tags['ref'] WHEN coalesce(tags['colour'], '') <> '' THEN tags['colour'] ELSE '?' END AS ref,
    tags['name'] AS tname, tags['colour'] AS tcolour, members
  FROM sel_elements WHERE type = 'relation'
),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY city_slug, ref ORDER BY pos) AS rn FROM rels) WHERE rn = 1),
shaped AS (
  SELECT city_slug, ref, tname, tcolour,
    flatten(list_transform(list_filter(members, lambda m: m.type = 'way' AND m.geometry IS NOT NULL),
                           lambda m: list_transform(m.geometry, lambda p: [p.lon, p.lat]))) AS coordinates
  FROM firsts
),
meta AS (SELECT DISTINCT * FROM line_meta),
line_rows AS (
SELECT s.city_slug, s.ref,
  CASE WHEN m.city_slug IS NOT NULL THEN m.name WHEN coalesce(s.tname, '') <> '' THEN s.tname ELSE 'Line ' || s.ref END AS name,
  CASE WHEN m.city_slug IS NOT NULL THEN m.color WHEN coalesce(s.tcolour, '') <> '' THEN s.tcolour ELSE '#6366f1' END AS color,
  CASE WHEN m.city_slug IS NOT NULL THEN m.status ELSE 'unknown' END AS status,
  CASE WHEN m.city_slug IS NOT NULL THEN m.open_year END AS open_year,
  s.coordinates
FROM shaped s LEFT JOIN meta m ON m.city_slug = s.city_slug AND m.ref = s.ref
WHERE len(s.coordinates) > 0
)
SELECT city_slug, 'stations' AS layer, count(*) AS n_features FROM station_rows GROUP BY city_slug
UNION ALL SELECT city_slug, 'lines', count(*) FROM line_rows GROUP BY city_slug
UNION ALL SELECT city_slug, 'wards', count(*) FROM wards GROUP BY city_slug
