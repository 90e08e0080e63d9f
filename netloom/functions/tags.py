"""Column expressions that read way tags for the road routing layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road class codes of the routing layout, per tag key, in code order.
HIGHWAY_CODES = {
    "road": 100, "motorway": 101, "motorway_link": 102, "motorway_junction": 103,
    "trunk": 104, "trunk_link": 105, "primary": 106, "primary_link": 107,
    "secondary": 108, "tertiary": 109, "residential": 110, "living_street": 111,
    "service": 112, "track": 113, "pedestrian": 114, "services": 115,
    "bus_guideway": 116, "path": 117, "cycleway": 118, "footway": 119,
    "bridleway": 120, "byway": 121, "steps": 122, "unclassified": 123,
    "secondary_link": 124, "tertiary_link": 125,
}
CYCLEWAY_CODES = {"lane": 201, "track": 202, "opposite_lane": 203, "opposite": 204}
TRACKTYPE_CODES = {"grade1": 301, "grade2": 302, "grade3": 303, "grade4": 304, "grade5": 305}


#: Speed in km/h assumed for a direction without a speed tag.
DEFAULT_SPEED = 50
#: Speed given to a speed tag that is not a plain number.
BAD_SPEED = -9999

# A plain signed decimal number with optional fraction and exponent,
# surrounded by optional white space (the spellings a tag parser accepts).
_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def tag(tags: Column | str, key: str) -> Column:
    """Value of ``key`` in a tag map, null when absent or the map is null."""
    col = F.col(tags) if isinstance(tags, str) else tags
    return col.getItem(key)


def code_lookup(value: Column, codes: dict[str, int]) -> Column:
    """Integer code of ``value`` from a literal map, null when not listed."""
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, value)


def class_code(tags: Column, track_grades: bool = False) -> Column:
    """``tag_id``: first listed value of highway, then cycleway (then tracktype)."""
    parts = [code_lookup(tag(tags, "highway"), HIGHWAY_CODES),
             code_lookup(tag(tags, "cycleway"), CYCLEWAY_CODES)]
    if track_grades:
        parts.append(code_lookup(tag(tags, "tracktype"), TRACKTYPE_CODES))
    return F.coalesce(*parts).cast("int")


def oneway_code(tags: Column) -> Column:
    """``one_way``: 1 yes, 2 no, -1 reversed, 0 anything else (case-insensitive, untrimmed)."""
    v = F.lower(tag(tags, "oneway"))
    return (F.when(v == "yes", 1).when(v == "no", 2).when(v == "reversed", -1)
            .otherwise(0).cast("int"))


def oneway_text(tags: Column) -> Column:
    v = F.lower(tag(tags, "oneway"))
    return (F.when(v == "yes", "YES").when(v == "no", "NO").when(v == "reversed", "REVERSED")
            .otherwise("UNKNOWN"))


def parse_speed(value: Column) -> Column:
    """Speed from a tag value: floor(x + 0.5) of a plain number, else -9999.

    Values that are not plain decimal numbers ('30 mph', 'walk', '50;30',
    '0x1E', 'NaN') and values outside the int range give -9999.
    """
    num = F.when(value.rlike(_NUMBER), F.trim(value, F.lit(" \t\n\r\f\u000b")).try_cast("double"))
    rounded = F.floor(num + F.lit(0.5))
    ok = rounded.isNotNull() & (rounded >= F.lit(-2147483648)) & (rounded <= F.lit(2147483647))
    return F.when(ok, rounded.cast("int")).otherwise(F.lit(BAD_SPEED))


def speed_forward(tags: Column) -> Column:
    """Forward speed: ``maxspeed`` if tagged, else ``maxspeed:forward``, else 50."""
    return _speed(tags, "maxspeed:forward")


def speed_backward(tags: Column) -> Column:
    return _speed(tags, "maxspeed:backward")


def _speed(tags: Column, directional: str) -> Column:
    both, one = tag(tags, "maxspeed"), tag(tags, directional)
    return (F.when(both.isNotNull(), parse_speed(both))
            .when(one.isNotNull(), parse_speed(one))
            .otherwise(F.lit(DEFAULT_SPEED)).cast("int"))
