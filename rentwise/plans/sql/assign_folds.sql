SELECT url, CAST(CAST(('0x' || substr(md5('42:' || url), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold FROM features
