"""Small hand-built input tables with the declared schemas."""

import datetime

from rentwise.sources import schemas

RAW_FIELDS = [f.strip().split(" ")[0] for f in schemas.RAW_LISTINGS.split(",")]
T0 = datetime.datetime(2026, 1, 1, 0, 0, 0)


def raw_rows(spark, rows):
    """Raw listings from dicts; unspecified columns get plain defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "seq": i + 1, "scrape_page": 1, "scraped_at": T0 + datetime.timedelta(hours=i), "source": "rentboard",
            "locality": "Zone A", "city": "Varunpur", "bhk": 2, "price": 50000, "price_unit": "per_month",
            "deposit": None, "area_sqft": 1000.0, "floor": 3.0, "total_floors": None, "furnishing": "Furnished",
            "url": f"https://listings.example/{i + 1}", "scraped_locality": "Zone A", "lat": 18.5, "lng": 73.5,
            "location_exact": True,
        }
        base.update(r)
        out.append(tuple(base[c] for c in RAW_FIELDS))
    return spark.createDataFrame(out, schemas.RAW_LISTINGS)


def stations(spark, coords):
    rows = [("varunpur", f"S{i}", lat, lng, [], False) for i, (lat, lng) in enumerate(coords)]
    return spark.createDataFrame(rows, schemas.METRO_STATIONS)
