"""A small hand-checked report: parsing, derivation and every headline figure."""

from __future__ import annotations

import datetime as dt

import pytest

from genmix.operators import generation as gen
from genmix.operators import kpi, mix, series

# A made-up report for the test: three days, some missing or empty outputs.
REPORT = """<?xml version="1.0" encoding="UTF-8"?>
<Document xmlns="urn:example:generation">
  <Header/>
  <DocBody>
    <Meta>ignored</Meta>
    <DailyData>
      <Day>2026-01-01</Day>
      <HourlyData>
        <Hour>1</Hour>
        <FuelTotal><Fuel>NUCLEAR</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>9000</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>HYDRO</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>5400</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>WIND</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>1000</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>GAS</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>600</Output></EnergyValue></FuelTotal>
      </HourlyData>
      <HourlyData>
        <Hour>24</Hour>
        <FuelTotal><Fuel>NUCLEAR</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>10000</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>HYDRO</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>3000</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>SOLAR</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>0</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>OTHER</Fuel><EnergyValue><OutputQuality>-1</OutputQuality><Output>100</Output></EnergyValue></FuelTotal>
      </HourlyData>
    </DailyData>
    <DailyData>
      <Day>2026-01-02</Day>
      <HourlyData>
        <Hour>1</Hour>
        <FuelTotal><Fuel>NUCLEAR</Fuel><EnergyValue><OutputQuality>-1</OutputQuality></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>WIND</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>2500</Output></EnergyValue></FuelTotal>
        <FuelTotal><Fuel>BIOFUEL</Fuel></FuelTotal>
        <FuelTotal><Fuel>GAS</Fuel><EnergyValue><OutputQuality>0</OutputQuality><Output>400</Output></EnergyValue></FuelTotal>
      </HourlyData>
    </DailyData>
    <DailyData>
      <Day>2026-01-03</Day>
      <HourlyData>
        <Hour>1</Hour>
        <FuelTotal><Fuel>NUCLEAR</Fuel><EnergyValue><OutputQuality/><Output/></EnergyValue></FuelTotal>
      </HourlyData>
    </DailyData>
  </DocBody>
</Document>
"""

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def ts(day, h):
    return dt.datetime.combine(day, dt.time(h))


def test_daylight_saving_day_keeps_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        rows = spark.createDataFrame(
            [(dt.date(2026, 3, 8), 3, "NUCLEAR", 1, 0), (dt.date(2026, 3, 8), 24, "WIND", 2, 0),
             (dt.date(2026, 3, 8), 0, "GAS", 3, 0), (dt.date(2026, 3, 8), 25, "GAS", 4, 0)],
            "day date, hour int, fuel_type string, output_mwh bigint, output_quality int")
        g = gen.record_generation_table(rows)
        got = [r["timestamp"] for r in g.collect()]
        assert got == [dt.datetime(2026, 3, 8, 2), dt.datetime(2026, 3, 8, 23),
                       dt.datetime(2026, 3, 7, 23), dt.datetime(2026, 3, 9, 0)]
        daily = dict((r[0], r[1]) for r in series.daily_generation(g).collect())
        assert daily == {dt.date(2026, 3, 8): 1, dt.date(2026, 3, 7): 0, dt.date(2026, 3, 9): 0}
        first = g.where(g["hour"] == 3)
        assert kpi.freshness(first).collect()[0]["label"] == "March 08, 2026 at 02:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
