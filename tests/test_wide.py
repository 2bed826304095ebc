"""Wide charts against their long form, computed independently in Python:
every cell is the long value of its bucket and series, and no bucket is lost."""

from __future__ import annotations

import math

from conftest import data_dir

from fleetlens import jobs


def test_history_trend_wide_equals_long_trend(spark):
    root = data_dir("sf0.01")
    long = {(r["bucket"], r["name"]): r["value"] for r in jobs.history_trend(spark, root).collect()}
    wide = jobs.history_trend_wide(spark, root)
    names = wide.columns[1:]
    assert wide.columns[0] == "bucket" and set(names) == {str(n) if n is not None else "null" for _, n in long}
    rows = wide.collect()
    assert {r["bucket"] for r in rows} == {b for b, _ in long}
    for r in rows:
        for n in names:
            want = long.get((r["bucket"], n))
            got = r[n]
            if want is None:
                assert got is None
            else:
                assert math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    counts = {}
    for _, n in long:
        counts[n] = counts.get(n, 0) + 1
    assert set(names) <= set(counts)
