"""Declared schemas of the input tables (Spark DDL strings)."""

RAW_LISTINGS = (
    "seq BIGINT, scrape_page BIGINT, scraped_at TIMESTAMP, source STRING, locality STRING, "
    "city STRING, bhk INT, price BIGINT, price_unit STRING, deposit BIGINT, area_sqft DOUBLE, "
    "floor DOUBLE, total_floors INT, furnishing STRING, url STRING, scraped_locality STRING, "
    "lat DOUBLE, lng DOUBLE, location_exact BOOLEAN"
)
LISTING_PAGES = "page_id BIGINT, city_slug STRING, page_no INT, fetched_at TIMESTAMP, html STRING"
LISTING_TEXTS = (
    "text_id BIGINT, url STRING, locality STRING, city STRING, bhk STRING, price STRING, "
    "area_sqft STRING, floor STRING, furnishing STRING, lat STRING, lng STRING, location_exact STRING"
)
MAP_ELEMENTS = (
    "pos BIGINT, city_slug STRING, type STRING, osm_id BIGINT, lat DOUBLE, lon DOUBLE, "
    "tags MAP<STRING, STRING>, "
    "members ARRAY<STRUCT<type: STRING, geometry: ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>>>"
)
WARD_FEATURES = "pos BIGINT, city_slug STRING, properties MAP<STRING, STRING>, geometry STRING"
CITIES = (
    "city_slug STRING, city STRING, network_pattern STRING, south DOUBLE, west DOUBLE, "
    "north DOUBLE, east DOUBLE"
)
LINE_META = "city_slug STRING, ref STRING, name STRING, color STRING, status STRING, open_year INT"
METRO_STATIONS = (
    "city_slug STRING, name STRING, lat DOUBLE, lng DOUBLE, lines ARRAY<STRING>, is_interchange BOOLEAN"
)
WARD_RISK = "priority INT, code STRING, risk STRING, label STRING, notes STRING"
RISK_LEVELS = "severity INT, risk STRING, color STRING, label STRING"

BY_NAME = {
    "raw_listings": RAW_LISTINGS,
    "listing_pages": LISTING_PAGES,
    "listing_texts": LISTING_TEXTS,
    "map_elements": MAP_ELEMENTS,
    "ward_features": WARD_FEATURES,
    "cities": CITIES,
    "line_meta": LINE_META,
    "metro_stations": METRO_STATIONS,
    "ward_risk": WARD_RISK,
    "risk_levels": RISK_LEVELS,
}
