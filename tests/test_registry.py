"""Registry upload: CSV read by header name, stored by replacement, read back as uploaded.

The hosts and clusters below are made up for this test.
"""

from __future__ import annotations

from fleetlens.sources.registry import load_instances, read_instances_csv, save_instances


def test_csv_round_trip_replaces_and_keeps_rows_as_uploaded(spark, tmp_path):
    first = tmp_path / "first.csv"
    first.write_text("cluster,host,owner\nc1,df-a,ops\nc1,DF-A ,ops\n,df-b,ops\n")
    second = tmp_path / "second.csv"
    second.write_text("host,cluster\ndf-z,c9\n")
    stored = str(tmp_path / "registry")
    save_instances(read_instances_csv(spark, str(first)), stored)
    rows = sorted(tuple(r) for r in load_instances(spark, stored).collect())
    assert rows == sorted([("df-a", "c1"), ("DF-A ", "c1"), ("df-b", None)])
    save_instances(read_instances_csv(spark, str(second)), stored)
    assert [tuple(r) for r in load_instances(spark, stored).collect()] == [("df-z", "c9")]
