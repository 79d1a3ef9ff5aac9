"""Distance joins of places against comparing all pairs."""

import math
import random
import re

from revmine.operators import places
from revmine.operators.places import nearest_places, same_places
from revmine.plans import directory

SCHEMA = "id string, name string, latitude double, longitude double"


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(v) for v in p) for p in (a, b))
    h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def valid(lat, lon):
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def check_nearest(got, points, k=5):
    """Same distances rank by rank; ids may differ only where distances are equal but for rounding."""
    found = {}
    for r in got:
        found.setdefault(r[0], []).append((r["rank"], r["neighbour_id"], r["distance_km"]))
    points = {i: p for i, p in points.items() if valid(*p)}
    assert set(found) == (set(points) if len(points) > 1 else set())
    for i, rows in found.items():
        want = sorted((distance(points[i], p), j) for j, p in points.items() if j != i)[:k]
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(want) + 1))
        for (_, j, d), (e, _) in zip(rows, want):
            assert abs(d - e) < 1e-6 and abs(distance(points[i], points[j]) - d) < 1e-6 and j != i


def test_nearest_in_dense_and_empty_regions(spark):
    rnd = random.Random(5)
    spots = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    spots += [(40 + rnd.gauss(0, 1e-3), -75 + rnd.gauss(0, 1e-3)) for _ in range(150)]
    spots += [(rnd.uniform(-0.1, 0.1), 180 - rnd.uniform(0, 0.1)) for _ in range(4)]
    spots += [(rnd.uniform(-0.1, 0.1), -180 + rnd.uniform(0, 0.1)) for _ in range(4)]
    spots += [(90 - rnd.uniform(0, 0.1), rnd.uniform(-180, 180)) for _ in range(8)]
    spots += [(90.0, 10.0), (90.0, -50.0), (0.0, 180.0), (0.0, -180.0), (None, 1.0), (math.nan, 1.0), (91.0, 0.0), (0.0, -181.0)]
    spots += [(10.0, 10.0)] * 20
    points = {f"p{i:03d}": s for i, s in enumerate(spots)}
    frame = spark.createDataFrame([(i, "n", *p) for i, p in points.items()], SCHEMA)
    got = nearest_places(frame, "id").collect()
    check_nearest(got, {i: p for i, p in points.items() if not any(v != v for v in p)})
    # Twenty at one point: the smallest other ids, at distance 0.
    shared = [i for i, p in points.items() if p == (10.0, 10.0)]
    for i in shared:
        assert [(r["neighbour_id"], r["distance_km"]) for r in sorted((r for r in got if r["id"] == i), key=lambda r: r["rank"])] == [
            (j, 0.0) for j in [j for j in shared if j != i][:5]]


def test_few_places(spark):
    for n in (0, 1, 3):
        points = {f"p{i}": (i * 50.0 - 60, i * 100.0 - 120) for i in range(n)}
        check_nearest(nearest_places(spark.createDataFrame([(i, "n", *p) for i, p in points.items()], SCHEMA), "id").collect(), points)


def test_nearby_businesses(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(f"{folder}/business.parquet").select("business_id", "latitude", "longitude").collect()
        check_nearest(directory.nearby_businesses(spark, folder).collect(),
                      {r[0]: (r[1], r[2]) for r in rows if not any(v is not None and v != v for v in r[1:])})


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_same_places_equal_all_pairs(spark):
    rnd = random.Random(8)
    rows = []
    for i in range(300):  # names of few letters, so that many are alike
        name = "".join(rnd.choice("ab C") for _ in range(rnd.choice([0, 1, 2, 5, 9, 9, 9])))
        rows.append((f"e{i:03d}", name, 50 + rnd.uniform(0, 0.01), 8 + rnd.uniform(0, 0.01)))
    rows += [("x1", "Corner Café", 0.0, 180.0), ("x2", "corner\tcafe", 0.0001, -180.0), ("x3", "Corner Café", None, 180.0),
             ("x4", None, 0.0, 180.0), ("x5", "Korner Caf", 0.0, 179.9999)]
    group = {r[0]: r[0] for r in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i
    plain = [(i, "".join(n.lower().split()), (lat, lon)) for i, n, lat, lon in rows if n is not None and valid(lat, lon)]
    for n, (i, a, p) in enumerate(plain):
        for j, b, q in plain[:n]:
            if distance(p, q) <= 0.1 and edit_distance(a, b) <= 2:
                low, high = sorted((top(i), top(j)))
                group[high] = low
    want = {i: top(i) for i in group}
    got = same_places(spark.createDataFrame(rows, SCHEMA), "id").collect()
    assert {r["id"]: r["group_id"] for r in got} == want and len(got) == len(rows)
    assert all(r["group_size"] == list(want.values()).count(r["group_id"]) for r in got)
    assert want["x2"] == want["x5"] == "x1" and len(set(want.values())) > 20


def test_tasks_grow_with_the_places(spark, monkeypatch):
    monkeypatch.setattr(places, "TASK_PLACES", 2)
    rows = [(f"p{i:02d}", 40 + i / 100, 5.0) for i in range(50)]
    found = places.nearest_places(spark.createDataFrame(rows, "id string, latitude double, longitude double"), "id", 1)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(level#\d+, cx#\d+L, cy#\d+L, cz#\d+L, 25\)", plan)) == 2
    assert found.where("id = 'p00'").first()["neighbour_id"] == "p01"
