"""Filtered bulletin and log reports against Python filtering of the
unfiltered rows: the total, the trend's sum and the detail rows agree."""

from __future__ import annotations

import regex
from conftest import data_dir

from fleetlens import jobs
from fleetlens.plans import bulletins, logs
from fleetlens.sources import logfiles, tables


def _wild(pattern: str):
    """Python twin of the wildcard match: ``*`` any run, case ignored, whole value."""
    body = "".join(".*" if ch == "*" else regex.escape(ch) for ch in pattern)
    rx = regex.compile("(?is)^" + body + "$")
    return lambda v: v is not None and rx.match(v) is not None


def _term(term: str):
    rx = regex.compile(r"(?iu)(^|[^\p{L}\p{N}])" + regex.escape(term) + r"($|[^\p{L}\p{N}])")
    return lambda v: v is not None and rx.search(v) is not None


def test_bulletin_filters_agree(spark):
    root = data_dir("sf0.01")
    ev, inst = tables.telemetry(spark, root), tables.instances(spark, root)
    lo, hi = jobs.history_window(ev, "_ingest_time")
    every = bulletins.bulletin_details(ev, inst, hi, lo).collect()
    filters = {"level": "err*", "source_name": "*e*", "cluster": "*"}
    want = [r for r in every if all(_wild(p)(r[f]) for f, p in filters.items())]
    assert 0 < len(want) < len(every)
    total = bulletins.bulletin_total(ev, inst, hi, lo, **filters).first()["total"]
    trend = bulletins.bulletin_trend(ev, inst, hi, lo, **filters).agg({"count": "sum"}).first()[0]
    details = bulletins.bulletin_details(ev, inst, hi, lo, **filters).count()
    assert total == trend == details == len(want)


def test_log_filters_agree(spark):
    root = data_dir("sf0.01")
    lf, inst = tables.log_files(spark, root), tables.instances(spark, root)
    lo, hi = jobs.history_window(logfiles.log_events(lf), "_time")
    every = logs.log_search(lf, inst, hi, hi - lo, levels=None).collect()
    errors = [r for r in every if r["level"] is not None and r["level"].upper() == "ERROR"]
    # A class name from a real error record: dots must match literally.
    term = errors[0]["_raw"].split()[4]
    filters = {"levels": ["error"], "terms": [term], "host": "*"}
    want = [r for r in errors if _term(term)(r["_raw"])]
    assert want
    total = logs.log_total(lf, inst, hi, hi - lo, **filters).first()["total"]
    trend = logs.log_trend(lf, inst, hi, hi - lo, **filters).agg({"count": "sum"}).first()[0]
    found = logs.log_search(lf, inst, hi, hi - lo, **filters).count()
    assert total == trend == found == len(want)
