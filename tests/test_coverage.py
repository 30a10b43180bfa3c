"""Previews of landed files and backfill plans against plain Python, and years compared by hand."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from genmix.operators import comparison
from genmix.schema import FUEL_OUTPUT, REPORT_LOG
from tests import xml_reference


def loaded_and_landed(root):
    """Rows of both sides as (grain, landing time, source, output), read without Spark."""
    con = duckdb.connect()
    log = dict(con.execute(f"SELECT report_id, landed_at FROM '{root}/report_log.parquet'").fetchall())
    loaded = [((a, d, h, f), log[r], r, o) for a, d, h, f, r, o in con.execute(
        "SELECT area_id, day, hour, fuel_type, report_id, output_mwh "
        f"FROM '{root}/fuel_output.parquet'").fetchall()]
    landed = []
    for file_id, area, at, body in con.execute(
            f"SELECT file_id, area_id, landed_at, body FROM '{root}/report_files.parquet'").fetchall():
        reason, doc = xml_reference.parse(body)
        if reason is None:
            landed += [((area, *r[:3]), at, file_id, r[3]) for r in xml_reference.records(doc)]
    return loaded, landed


def last_values(side):
    found = {}
    for grain, at, source, output in side:
        order, values = found.get(grain, (None, set()))
        if order is None or (at, source) > order:
            order, values = (at, source), set()
        if (at, source) == order:
            values.add(output)
        found[grain] = order, values
    return found


def test_years_are_compared_by_date(spark):
    day = dt.date
    rows = [(1, 1, day(2024, 2, 29), 1, "GAS", 100, 0), (1, 1, day(2023, 2, 28), 1, "GAS", 60, 0),
            (1, 1, day(2023, 2, 27), 25, "GAS", 20, 0),   # 00:00 on 28 February
            (1, 1, day(2024, 2, 28), 24, "GAS", 999, 0), (1, 1, day(2023, 3, 1), 1, "GAS", 999, 0),
            (1, 1, day(2023, 2, 28), 2, "WIND", None, 0), (1, 1, day(2024, 2, 29), 2, "WIND", 5, 0),
            (1, 2, day(2024, 2, 29), 1, "GAS", 90, 0)]    # replaces the first reading
    log = [(1, 1, "a.xml", dt.datetime(2024, 3, 1), 1), (2, 1, "b.xml", dt.datetime(2024, 3, 2), 2)]
    found = comparison.year_over_year(spark.createDataFrame(rows, FUEL_OUTPUT), spark.createDataFrame(log, REPORT_LOG),
                                      "2024-02-29", "2024-02-29")
    assert sorted(map(tuple, found.collect())) == [
        (1, "Fossil", 90, 80, 12.5, 1, 1), (1, "Renewable", 5, None, None, 1, 1)]
    with pytest.raises(ValueError):
        comparison.year_over_year(spark.createDataFrame(rows, FUEL_OUTPUT), spark.createDataFrame(log, REPORT_LOG),
                                  "2024-03-01", "2024-02-29")
