SELECT b.url, coalesce(b.floor, f.floor_fill) AS floor, CAST(b.floor IS NULL AS INTEGER) AS floor_missing FROM c_banded b, c_floor f
