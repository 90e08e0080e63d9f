import random

from netloom.operators.outlines import outlines


def run(spark, cells, cell=10):
    """Rings of one area; each cell has a point on its lower left corner and one inside."""
    points = [(7, x * cell + d, y * cell + d) for x, y in cells for d in (0, 4)]
    rows = outlines(spark.createDataFrame([*points, (7, None, 3)], "root long, lon_e7 long, lat_e7 long"), cell).collect()
    assert sorted(r["ring_no"] for r in rows) == list(range(1, len(rows) + 1))
    return [[(p["lon_e7"] // cell, p["lat_e7"] // cell) for p in r["ring"]] for r in sorted(rows, key=lambda r: r["ring_no"])]


def doubled_area(ring):
    return sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))


def test_bar_west_of_zero(spark):
    assert run(spark, [(-2, -1), (-1, -1), (0, -1)]) == [[(-2, -1), (1, -1), (1, 0), (-2, 0), (-2, -1)]]


def test_hole_runs_clockwise(spark):
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)]
    assert run(spark, cells) == [[(0, 0), (3, 0), (3, 3), (0, 3), (0, 0)], [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]]


def test_cells_that_touch_at_a_corner_stay_apart(spark):
    assert run(spark, [(0, 0), (1, 1)]) == [[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]]
    assert run(spark, [(0, 1), (1, 0)]) == [[(0, 1), (1, 1), (1, 2), (0, 2), (0, 1)], [(1, 0), (2, 0), (2, 1), (1, 1), (1, 0)]]


def test_holes_that_touch_at_a_corner_share_a_line(spark):
    cells = [(x, y) for x in range(4) for y in range(4) if (x, y) not in ((1, 1), (2, 2))]
    outer, hole = run(spark, cells)
    assert doubled_area(outer) == 32 and doubled_area(hole) == -4 and hole.count((2, 2)) == 2


def test_random_areas_keep_their_size(spark):
    pick = random.Random(5)
    cells = {(pick.randrange(-6, 6), pick.randrange(-6, 6)) for _ in range(80)}
    rings = run(spark, cells)
    assert sum(map(doubled_area, rings)) == 2 * len(cells)
    assert [ring[0] for ring in rings] == sorted(min(ring) for ring in rings)
    # A cell lies in the area if a ray from its middle to the east crosses one more line up than down.
    for x in range(-7, 7):
        for y in range(-7, 7):
            turns = sum((b[1] > y >= a[1]) - (a[1] > y >= b[1]) for ring in rings for a, b in zip(ring, ring[1:]) if a[0] == b[0] > x)
            assert turns == ((x, y) in cells)
