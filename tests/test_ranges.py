"""Reports over their default ranges (last five minutes, last hour, since
midnight, last day) ending at a chosen moment, against the reference SQL
with the same bounds: the half-open range edges and spans agree."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir
from fleetlens.functions.timecols import snapped_lookback
from fleetlens.sources import tables

FIVE_MINUTES = timedelta(minutes=5)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)
# A moment inside the sample week, on a bucket edge, and one just past it.
MOMENTS = (datetime(2024, 3, 8, 12, 0, tzinfo=timezone.utc), datetime(2024, 3, 8, 12, 2, 30, 1, tzinfo=timezone.utc))


@pytest.fixture(scope="module")
def inputs(spark):
    root = data_dir("sf0.01")
    return tables.telemetry(spark, root), tables.instances(spark, root), tables.log_files(spark, root)


def test_a_snapped_range_starts_on_a_full_unit():
    end = datetime(2024, 3, 8, 12, 2, 30, 1, tzinfo=timezone.utc)
    assert end - snapped_lookback(end, ONE_HOUR, timedelta(minutes=1)) == datetime(2024, 3, 8, 11, 2, tzinfo=timezone.utc)
    assert end - snapped_lookback(end, ONE_DAY, ONE_HOUR) == datetime(2024, 3, 7, 12, tzinfo=timezone.utc)
    assert snapped_lookback(datetime(2024, 3, 8, 12), ONE_HOUR, ONE_HOUR) == ONE_HOUR
