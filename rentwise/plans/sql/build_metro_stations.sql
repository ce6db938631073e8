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
k AS (SELECT *, row_number() OVER (PARTITION BY city_slug, lower(name) ORDER BY pos) AS rn FROM s WHERE name <> '')
SELECT city_slug, name, lat, lng, lines, len(lines) > 1 AS is_interchange, pos FROM (
  SELECT city_slug, name, lat, lng, pos,
    list_filter(list_transform(string_split(coalesce(line_text, ''), ';'), lambda x: regexp_replace(x, '\A[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g')), lambda x: x <> '') AS lines
  FROM k WHERE rn = 1
)
