"""Tag profiles: which ways form a network and which attributes they carry.

A profile is a predicate over the ``tags`` map plus named attribute columns.
Selection is a plain ``filter``/``withColumns``, so Catalyst can push it below
the node lookup and prune every column the build does not use.
Tag values compare exactly: case and spaces count, and a way with null tags
never passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netloom.functions import tags as T

TagPredicate = Callable[[Column], Column]


@dataclass(frozen=True)
class Profile:
    """A network profile: ``where(tags)`` selects ways, ``attrs`` adds columns."""

    name: str
    where: TagPredicate
    attrs: dict[str, Callable[[Column], Column]] = field(default_factory=dict)

    def predicate(self, tags: Column) -> Column:
        return tags.isNotNull() & F.coalesce(self.where(tags), F.lit(False))


def _not_area(tags: Column) -> Column:
    return ~T.tag(tags, "area").eqNullSafe("yes")


# Highway values of the walkable network.
PEDESTRIAN_HIGHWAYS = ["residential", "service", "road", "footway", "path", "pedestrian",
                       "sidewalk", "crossing", "steps", "track", "living_street", "bridleway"]
# Power values of the power-line network.
POWER_LINES = ["line", "minor_line", "cable"]

PEDESTRIAN = Profile(
    "pedestrian",
    lambda t: T.tag(t, "highway").isin(PEDESTRIAN_HIGHWAYS) & _not_area(t))

WATERWAYS = Profile(
    "waterway",
    lambda t: T.tag(t, "waterway").isNotNull() & _not_area(t))

POWER = Profile(
    "power",
    lambda t: T.tag(t, "power").isin(POWER_LINES) & _not_area(t))


def roads(track_grades: bool = False) -> Profile:
    """Road routing profile.

    A way passes when its highway value is a listed road class, or its
    cycleway value is a listed cycleway class, or its tracktype passes the
    third test.  By default that test compares tracktype against the cycleway
    values (so grade1..grade5 never admit a way), which is what the routing
    layout's importer style does; ``track_grades=True`` tests grade1..grade5.
    No area test applies.
    """
    track_values = list(T.TRACKTYPE_CODES if track_grades else T.CYCLEWAY_CODES)
    return Profile(
        "road_track_grades" if track_grades else "road",
        lambda t: (T.tag(t, "highway").isin(list(T.HIGHWAY_CODES))
                   | T.tag(t, "cycleway").isin(list(T.CYCLEWAY_CODES))
                   | T.tag(t, "tracktype").isin(track_values)),
        {"tag_id": lambda t: T.class_code(t, track_grades),
         "name": lambda t: T.tag(t, "name"),
         "one_way": T.oneway_code,
         "oneway": T.oneway_text,
         "maxspeed_forward": T.speed_forward,
         "maxspeed_backward": T.speed_backward,
         "priority": lambda t: F.lit(0).cast("int")})


ROADS = roads()

# Highway and cycleway values of the default cycle-route profile.
CYCLE_HIGHWAYS = ["cycleway", "path", "track"]
CYCLE_LANES = ["lane", "track"]

CYCLE_ROUTES = Profile(
    "cycle",
    lambda t: ((T.tag(t, "highway").isin(CYCLE_HIGHWAYS) | T.tag(t, "cycleway").isin(CYCLE_LANES))
               & _not_area(t)),
    {"surface": lambda t: T.tag(t, "surface")})


def select_ways(ways: DataFrame, profile: Profile, tags_col: str = "tags") -> DataFrame:
    """Ways passing the profile, with the profile's attribute columns added."""
    tags = F.col(tags_col)
    out = ways.filter(profile.predicate(tags))
    if profile.attrs:
        out = out.withColumns({name: fn(tags) for name, fn in profile.attrs.items()})
    return out


def classify_ways(ways: DataFrame, track_grades: bool = False) -> DataFrame:
    """Add ``tag_id``: the class code of the first listed key (highway, cycleway[, tracktype])."""
    return ways.withColumn("tag_id", T.class_code(F.col("tags"), track_grades))


def with_oneway(ways: DataFrame) -> DataFrame:
    """Add ``one_way`` (1, 2, -1 or 0) and ``oneway`` ('YES', 'NO', 'REVERSED', 'UNKNOWN')."""
    return ways.withColumns({"one_way": T.oneway_code(F.col("tags")), "oneway": T.oneway_text(F.col("tags"))})


def with_maxspeed(ways: DataFrame) -> DataFrame:
    """Add ``maxspeed_forward`` and ``maxspeed_backward`` in km/h from the speed tags."""
    return ways.withColumns({"maxspeed_forward": T.speed_forward(F.col("tags")),
                             "maxspeed_backward": T.speed_backward(F.col("tags"))})
