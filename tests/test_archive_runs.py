"""Dated runs from archives: outcomes, columns, changed deliveries, exports (all feeds made up for the test)."""

import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F
from quaylake.functions.text import display_name
from quaylake.operators.stations import cross_feed_stations
from quaylake.sources.lake import ARCHIVES_SCHEMA

RUN = "2026-10-26"
CALENDAR = b"service_id,monday,start_date,end_date\nW,1,20260101,20261231\n"


def archive_rows(spark, feeds):
    rows = [(f"file:/lake/{feed}/gtfs.zip", dt.datetime(2026, 10, 26), len(data), data) for feed, data in feeds.items()]
    return spark.createDataFrame(rows, ARCHIVES_SCHEMA)


def test_combining_accents_stay_within_a_word(spark):
    row = spark.createDataFrame([("place de la république",)], "n string").select(display_name(F.col("n"))).first()
    assert row[0] == "Place De La République"


def test_only_plain_decimals_are_coordinates(spark):
    values = ["48.1", " 48.1004 ", "NaN", "1e30", "48.1d", "48,1", "", None, "99999999999999999999"]
    rows = [("7", f"S{i}", "Gare", value, "2.1", None) for i, value in enumerate(values)]
    stops = spark.createDataFrame(rows, "dataset_id string, stop_id string, stop_name string, stop_lat string, stop_lon string, parent_station string")
    assert [(row.lat_cell, row.n_stations) for row in cross_feed_stations(stops).collect()] == [(48100, 2)]
