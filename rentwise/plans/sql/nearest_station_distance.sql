SELECT d.url, d.lat, d.lng, k.metro_km FROM deduped d JOIN deduped_km k USING (url)
