"""Extract readers and writers, storage round trips and run-committed tables."""

import datetime as dt
import lzma
import struct
import zlib

import pyarrow as pa
import pytest
from netloom.session import scratch_path
from netloom.sources.convert import convert_extract
from netloom.sources.osmxml import read_osm_xml, write_osm_xml
from netloom.sources.store import load_network, save_network

TS = dt.datetime(2020, 5, 1, 12, 30, 15)

# Account names, tags and coordinates below are made up for the tests.


# A minimal PBF encoder written from the format description, for the tests only.

def _uv(v):
    v = v + (1 << 64) if v < 0 else v
    out = bytearray()
    while True:
        b, v = v & 0x7F, v >> 7
        out.append(b | 0x80 if v else b)
        if not v:
            return bytes(out)


def _ld(field, payload):
    return _uv(field << 3 | 2) + _uv(len(payload)) + payload


def _vi(field, v):
    return _uv(field << 3) + _uv(v)


def _zz(v):
    return (v << 1) ^ (v >> 63)


def _deltas(vals):
    out, prev = [], 0
    for v in vals:
        out.append(_zz(v - prev))
        prev = v
    return b"".join(_uv(x) for x in out)


def _blob(kind, block, compress=True):
    body = _vi(2, len(block)) + _ld(3, zlib.compress(block)) if compress else _ld(1, block)
    header = _ld(1, kind) + _vi(3, len(body))
    return struct.pack(">I", len(header)) + header + body


def _pbf_bytes():
    strings = [b"", b"highway", b"residential", b"ann", b"junction", b"roundabout"]
    table = b"".join(_ld(1, s) for s in strings)
    ts = int(TS.replace(tzinfo=dt.timezone.utc).timestamp())
    info = (_ld(1, b"".join(_uv(v) for v in [3, 1])) + _ld(2, _deltas([ts, ts]))
            + _ld(3, _deltas([10, 11])) + _ld(4, _deltas([7, 7])) + _ld(5, _deltas([3, 3])))
    dense = (_ld(1, _deltas([1, 2])) + _ld(5, info) + _ld(8, _deltas([425000002, -899999999]))
             + _ld(9, _deltas([15000001, -1799999999])) + _ld(10, b"".join(_uv(v) for v in [4, 5, 0, 0])))
    nodes_block = _ld(1, table) + _ld(2, _ld(2, dense)) + _vi(17, 100)
    way = (_vi(1, 100) + _ld(2, _uv(1)) + _ld(3, _uv(2))
           + _ld(4, _vi(1, 2) + _vi(2, ts) + _vi(3, 20) + _vi(4, 7) + _vi(5, 3))
           + _ld(8, _deltas([2, 1, 2])))
    ways_block = _ld(1, table) + _ld(2, _ld(3, way))
    header = _ld(4, b"OsmSchema-V0.6") + _ld(4, b"DenseNodes")
    return (_blob(b"OSMHeader", header) + _blob(b"OSMData", nodes_block)
            + _blob(b"OSMData", ways_block, compress=False))


def test_convert_replaces_output(spark, tmp_path):
    path = tmp_path / "tiny.osm.pbf"
    path.write_bytes(_pbf_bytes())
    target = scratch_path(spark, "convert-test")
    spark.createDataFrame([(999,)], "id long").write.parquet(f"{target}/ways.parquet")
    convert_extract(spark, str(path), target, "parquet", files=3, src_format="pbf")
    ways = spark.read.parquet(f"{target}/ways.parquet").collect()
    assert [r.id for r in ways] == [100]


def test_network_json_round_trip(spark):
    edges = spark.createDataFrame(
        [(1, 10, 1, 2, {"a": "b"}, [{"lon_e7": 0, "lat_e7": 0}, {"lon_e7": 1, "lat_e7": 1}]),
         (2, 11, 2, 3, None, [{"lon_e7": 1, "lat_e7": 1}, {"lon_e7": 2, "lat_e7": 2}])],
        "id long, osm_id long, source_node_id long, target_node_id long, tags map<string,string>, "
        "geom array<struct<lon_e7:long,lat_e7:long>>")
    vertices = spark.createDataFrame([(1, 0.0, 0.0, None)], "id long, lon double, lat double, tags map<string,string>")
    folder = scratch_path(spark, "json-test")
    save_network(vertices, edges, folder, tags_as_json=True)
    assert dict(spark.read.parquet(f"{folder}/edges").dtypes)["tags"] == "string"
    _, back = load_network(spark, folder, json_tags=("tags",))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, edges.collect()))


def test_convert_to_sharded_xml(spark, tmp_path):
    path = tmp_path / "tiny.osm.pbf"
    path.write_bytes(_pbf_bytes())
    target = scratch_path(spark, "convert-xml-test")
    convert_extract(spark, str(path), target, "xml", files=2, src_format="pbf")
    nodes, _ = read_osm_xml(spark, f"{target}/nodes")
    _, ways = read_osm_xml(spark, f"{target}/ways")
    assert sorted((r.id, r.lon_e7, r.lat_e7) for r in nodes.collect()) == \
        [(1, 15000001, 425000002), (2, -1799999999, -899999999)]
    assert [(r.id, r.node_ids) for r in ways.collect()] == [(100, [2, 1, 2])]


def test_xml_times_are_exact_where_clocks_change(spark):
    folder = scratch_path(spark, "xml-times-test")
    seconds = [1583634600 + 1800 * i for i in range(6)] + [1604205000 + 1800 * i for i in range(6)] + [-1]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        nodes = (spark.createDataFrame([(i, s) for i, s in enumerate(seconds)], "id long, s long")
                 .selectExpr("id", "1 as version", "timestamp_seconds(s) as ts", "1L as changeset", "1L as uid", "'a' as user",
                             "0L as lon_e7", "0L as lat_e7", "map('k', 'v') as tags"))
        write_osm_xml(nodes, None, folder)
        back = read_osm_xml(spark, f"{folder}/nodes")[0].selectExpr("id", "unix_seconds(ts) as s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["id"]: r["s"] for r in back} == dict(enumerate(seconds))
