"""File sources and sinks, each checked by a round trip through a fresh folder."""

import json
from rentwise.sources.tables import read_stations


def test_station_file_keeps_usable_stations(spark, tmp_path):
    st = [{"city_slug": "c", "name": "A", "lat": 1.0, "lng": 2.0, "lines": [], "is_interchange": False},
          {"city_slug": "c", "name": "B", "lat": None, "lng": 2.0, "lines": ["1"], "is_interchange": False},
          {"city_slug": "c", "name": "C", "lat": 0.0, "lng": 0.0, "lines": [], "is_interchange": False}]
    (tmp_path / "stations.json").write_text(json.dumps(st))
    got = read_stations(spark, str(tmp_path / "stations.json"), fmt="json").collect()
    assert [r["name"] for r in got] == ["A"]
