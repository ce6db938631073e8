SELECT row_number() OVER (ORDER BY seq) AS listing_id, url, seq FROM deduped
