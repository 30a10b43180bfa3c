"""Snapshots replace each other safely; refreshes, history loads and merges behave."""

from __future__ import annotations

import tempfile

import duckdb
import pytest
from genmix.operators.generation import record_generation_table
from genmix.operators.quality import ValidationError, validate
from genmix.schema import GENERATION
from genmix.sources import store


def _root(spark) -> str:
    return tempfile.mkdtemp(prefix="snap-", dir="/tmp")


def _records(spark, rows):
    return record_generation_table(spark.createDataFrame(
        rows, "day date, hour int, fuel_type string, output_mwh bigint, output_quality int"))


def _landed(spark, bodies):
    return spark.createDataFrame(
        [(i, f"/land/{i}.xml", b) for i, b in enumerate(bodies, start=1)],
        "file_id bigint, path string, body string")


def _report(days: int, fuels=("NUCLEAR", "WIND", "GAS")) -> str:
    # A made-up well-formed report body covering `days` days from 2026-01-01.
    parts = ["<Document><DocBody>"]
    for d in range(days):
        parts.append(f"<DailyData><Day>2026-01-{d + 1:02d}</Day>")
        for h in range(1, 25):
            parts.append(f"<HourlyData><Hour>{h}</Hour>")
            for f in fuels:
                parts.append(f"<FuelTotal><Fuel>{f}</Fuel><EnergyValue><OutputQuality>0"
                             f"</OutputQuality><Output>{100 + h}</Output></EnergyValue></FuelTotal>")
            parts.append("</HourlyData>")
        parts.append("</DailyData>")
    parts.append("</DocBody></Document>")
    return "".join(parts)


def test_validate_raises_first_failing_rule(spark):
    import datetime as dt
    g = _records(spark, [(None, 1, "GAS", 1, 0), (dt.date(2026, 1, 1), 1, "GAS", None, 0)])
    with pytest.raises(ValidationError) as err:
        validate(g, min_records=1)
    assert err.value.rule == "timestamps_present"
    empty = spark.createDataFrame([], GENERATION)
    with pytest.raises(ValidationError) as err:
        validate(empty)
    assert err.value.rule == "not_empty"


def _last_accepted(root: str, min_records: int):
    con = duckdb.connect()
    last = con.execute(f"""
        WITH r AS (SELECT report_id, max(landed_at) AS landed_at
                   FROM '{root}/report_log.parquet' GROUP BY 1),
             v AS (SELECT report_id, count(*) AS n, count(*) FILTER (WHERE day IS NULL) AS nulls,
                   count(output_mwh) AS outs FROM '{root}/fuel_output.parquet' GROUP BY 1)
        SELECT r.report_id FROM r JOIN v USING (report_id)
        WHERE n >= {min_records} AND nulls = 0 AND outs > 0
        ORDER BY landed_at DESC, report_id DESC LIMIT 1""").fetchall()
    if not last:
        return 0
    return con.execute(f"SELECT count(*) FROM '{root}/fuel_output.parquet' "
                       f"WHERE report_id = {last[0][0]}").fetchone()[0]


def test_partitioned_writes_keep_every_row_and_the_setting(spark, tmp_path):
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    with store.unsorted_writes(spark):
        assert int(spark.conf.get(name)) == store.OPEN_FOLDERS
    n_folders = 3 * store.OPEN_FOLDERS
    rows = spark.range(1000).selectExpr("id", f"id % {n_folders} AS year", "IF(id % 7 = 0, 'odd', NULL) AS reason")
    split = store.write_split(rows, str(tmp_path / "split"), partition_by=("year",))
    assert (split.clean.count(), split.quarantine.count()) == (857, 143)
    assert spark.conf.get(name) == before
