WITH rels AS (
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
meta AS (SELECT DISTINCT * FROM line_meta)
SELECT s.city_slug, s.ref,
  CASE WHEN m.city_slug IS NOT NULL THEN m.name WHEN coalesce(s.tname, '') <> '' THEN s.tname ELSE 'Line ' || s.ref END AS name,
  CASE WHEN m.city_slug IS NOT NULL THEN m.color WHEN coalesce(s.tcolour, '') <> '' THEN s.tcolour ELSE '#6366f1' END AS color,
  CASE WHEN m.city_slug IS NOT NULL THEN m.status ELSE 'unknown' END AS status,
  CASE WHEN m.city_slug IS NOT NULL THEN m.open_year END AS open_year,
  s.coordinates
FROM shaped s LEFT JOIN meta m ON m.city_slug = s.city_slug AND m.ref = s.ref
WHERE len(s.coordinates) > 0
