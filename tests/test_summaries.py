"""Box-plot figures compared with NumPy on small made-up groups."""

import numpy as np

from rentwise.operators.summaries import box_stats


def test_box_stats_equal_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {1: [5], 2: [7, 7, 7, 7, 90], 3: rng.integers(1, 40, 200).tolist() + [400, -300], 4: [1, 2]}
    rows = [(g, int(v)) for g, values in groups.items() for v in values] + [(5, None), (None, 3)]
    got = {r["g"]: tuple(r)[1:] for r in box_stats(spark.createDataFrame(rows, "g int, v bigint"), "g", "v").collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        v = np.array(values, dtype=float)
        q1, median, q3 = np.percentile(v, [25, 50, 75])
        inside = v[(v >= q1 - 1.5 * (q3 - q1)) & (v <= q3 + 1.5 * (q3 - q1))]
        assert np.allclose(got[g], (len(v), q1, median, q3, inside.min(), inside.max(), len(v) - len(inside)))
