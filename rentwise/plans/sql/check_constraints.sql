SELECT 'listings_url_key' AS "check", count(*) - count(DISTINCT url) + count(*) FILTER (WHERE url IS NULL) AS violations FROM cleaned
UNION ALL SELECT 'listings_price_not_null', count(*) FILTER (WHERE price IS NULL) FROM cleaned
UNION ALL SELECT 'localities_key', count(*) - count(DISTINCT locality) + count(*) FILTER (WHERE locality IS NULL) FROM localities
UNION ALL SELECT 'localities_tier_domain', count(*) FILTER (WHERE tier IS NULL OR tier NOT IN ('budget', 'mid', 'premium')) FROM localities
UNION ALL SELECT 'listings_locality_fk', count(*) FROM cleaned c
  WHERE c.locality IS NOT NULL AND NOT EXISTS (SELECT 1 FROM localities l WHERE l.locality = c.locality)
