"""Tag profiles, class codes, one-way codes and speed parsing."""

import pytest
from pyspark.sql import functions as F

from netloom.functions import tags as T
from netloom.operators.profiles import CYCLE_ROUTES, PEDESTRIAN, POWER, ROADS, WATERWAYS, roads, select_ways


def _tags_df(spark, rows):
    return spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "id long, tags map<string,string>")


@pytest.mark.parametrize("tags,profiles", [
    ({"highway": "footway"}, {"pedestrian", "road"}),
    ({"highway": "footway", "area": "yes"}, {"road"}),
    ({"highway": "footway", "area": "Yes"}, {"pedestrian", "road"}),
    ({"highway": "sidewalk"}, {"pedestrian"}),
    ({"highway": "Residential"}, set()),
    ({"highway": "residential "}, set()),
    ({"highway": "proposed", "cycleway": "lane"}, {"road"}),
    ({"tracktype": "grade2"}, set()),
    ({"tracktype": "lane"}, {"road"}),
    ({"waterway": "dam"}, {"waterway"}),
    ({"waterway": "no"}, {"waterway"}),
    ({"power": "substation"}, set()),
    ({"power": "minor_line"}, {"power"}),
    (None, set()),
])
def test_profiles(spark, tags, profiles):
    df = _tags_df(spark, [tags])
    got = {p.name for p in (PEDESTRIAN, WATERWAYS, POWER, ROADS) if select_ways(df, p).count() == 1}
    assert got == profiles


def test_track_grades_option(spark):
    df = _tags_df(spark, [{"tracktype": "grade2"}, {"tracktype": "lane"}, {"highway": "path", "tracktype": "grade1"}])
    got = {r.id: r.tag_id for r in select_ways(df, roads(track_grades=True)).collect()}
    assert got == {0: 302, 2: 117}


def test_class_codes(spark):
    df = _tags_df(spark, [{"highway": "residential"}, {"highway": "proposed", "cycleway": "lane"},
                          {"tracktype": "lane"}, {"highway": "tertiary_link", "cycleway": "track"}])
    got = {r.id: r.tag_id for r in select_ways(df, ROADS).collect()}
    assert got == {0: 110, 1: 201, 2: None, 3: 125}


@pytest.mark.parametrize("value,code,text", [
    ("yes", 1, "YES"), ("YES", 1, "YES"), ("no", 2, "NO"), ("Reversed", -1, "REVERSED"),
    ("-1", 0, "UNKNOWN"), ("true", 0, "UNKNOWN"), ("1", 0, "UNKNOWN"), (" yes", 0, "UNKNOWN"), (None, 0, "UNKNOWN"),
])
def test_oneway(spark, value, code, text):
    df = _tags_df(spark, [{"highway": "road"} | ({"oneway": value} if value is not None else {})])
    r = df.select(T.oneway_code(F.col("tags")).alias("c"), T.oneway_text(F.col("tags")).alias("t")).first()
    assert (r.c, r.t) == (code, text)


@pytest.mark.parametrize("value,speed", [
    ("40", 40), (" 40", 40), ("49.5", 50), ("1e2", 100), ("+30", 30), (".5", 1), ("-2.5", -2),
    ("30 mph", -9999), ("walk", -9999), ("none", -9999), ("50;30", -9999), ("0x1E", -9999),
    ("NaN", -9999), ("", -9999), ("RO:urban", -9999), ("1e12", -9999), ("0", 0),
])
def test_parse_speed(spark, value, speed):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(T.parse_speed(F.col("v")).alias("s")).first().s == speed


@pytest.mark.parametrize("tags,fwd,bwd", [
    ({}, 50, 50),
    ({"maxspeed": "49.5", "maxspeed:forward": "70"}, 50, 50),
    ({"maxspeed:forward": "70", "maxspeed:backward": "40"}, 70, 40),
    ({"maxspeed:forward": "70"}, 70, 50),
    ({"maxspeed": "30 mph"}, -9999, -9999),
])
def test_speeds(spark, tags, fwd, bwd):
    df = _tags_df(spark, [tags])
    r = df.select(T.speed_forward(F.col("tags")).alias("f"), T.speed_backward(F.col("tags")).alias("b")).first()
    assert (r.f, r.b) == (fwd, bwd)


def test_custom_profile(spark):
    df = _tags_df(spark, [{"highway": "cycleway", "surface": "asphalt"}, {"highway": "path", "area": "yes"},
                          {"highway": "residential", "cycleway": "track"}, {"highway": "Cycleway"}])
    got = {r.id: r.surface for r in select_ways(df, CYCLE_ROUTES).select("id", "surface").collect()}
    assert got == {0: "asphalt", 2: None}
