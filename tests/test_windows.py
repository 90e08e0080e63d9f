import random
from fractions import Fraction

import pytest

from netloom.operators import windows


def meets(line, x0, x1, y0, y1):
    """Clip each segment against the window with exact fractions."""
    for (ax, ay), (bx, by) in zip(line, line[1:]):
        low, high = Fraction(0), Fraction(1)
        for a, d, least, most in ((ax, bx - ax, x0, x1), (ay, by - ay, y0, y1)):
            if d == 0:
                if not least <= a <= most:
                    high = Fraction(-1)
                continue
            one, other = sorted((Fraction(least - a, d), Fraction(most - a, d)))
            low, high = max(low, one), min(high, other)
        if low <= high:
            return True
    return False


@pytest.mark.parametrize("cell", [7, 200_000])
def test_windows_match_a_full_scan_and_skip_files(spark, tmp_path, monkeypatch, cell):
    monkeypatch.setattr(windows, "CELL", cell)
    pick = random.Random(cell)
    lines = []
    for i in range(300):
        x, y = (20, 20) if i < 80 else (pick.randint(-200, 200), pick.randint(-200, 200))
        lines.append((i, [(x, y)] + [(x + pick.randint(-12, 12), y + pick.randint(-12, 12)) for _ in range(pick.randint(1, 4))]))
    boxes = [(k, x, x + 15, y, y + 15) for k, (x, y) in enumerate((pick.randint(-200, 0), pick.randint(-200, 0)) for _ in range(12))]
    rows = spark.createDataFrame([(i, [dict(lon_e7=x, lat_e7=y) for x, y in line]) for i, line in lines],
                                 "gid long, geom array<struct<lon_e7:long,lat_e7:long>>")
    path = str(tmp_path / "lines")
    windows.save_by_place(rows, path, "geom", rows_per_file=20)
    around = spark.createDataFrame(boxes, "box long, x0 long, x1 long, y0 long, y1 long")
    found = windows.lines_in_windows(spark, path, "geom", around).select("box", "gid").collect()
    assert sorted(map(tuple, found)) == sorted((k, i) for k, *box in boxes for i, line in lines if meets(line, *box))
    bounds = spark.read.parquet(f"{path}/_bounds").collect()
    assert 0 < len(windows.files_in_windows(spark, path, around.limit(1))) < len(bounds) / 2
    # The spot where 80 lines begin is dealt to several files.
    assert sum(b["min_x"] <= 20 <= b["max_x"] and b["min_y"] <= 20 <= b["max_y"] for b in bounds) >= 3
    assert windows.lines_in_windows(spark, path, "geom", around.limit(0)).count() == 0
