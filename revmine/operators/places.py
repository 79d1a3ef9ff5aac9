"""Joins of places by distance on the earth's surface.

Places are sorted into cubes around their points on the unit sphere, so that neighbours are found
across the 180th meridian and the poles as anywhere else, and each place is compared only with
those in its own and adjoining cubes. Places without valid coordinates take no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revmine.operators.graph import connected_components
from revmine.operators.skew import lookup
from revmine.session import stored

EARTH_RADIUS_KM = 6371.0
# Cubes halve from level to level; those of the last one are less than a metre wide.
LEVELS = 24
# Places in a task that looks for neighbours, on average: each is compared with dozens of others.
TASK_PLACES = 5000
# Cubes for pairs within a distance are this many times as wide, so that few places lie near a face.
_CUBE = 10


def located(places: DataFrame) -> DataFrame:
    """Places with valid ``latitude`` and ``longitude``, and their point ``x, y, z`` on the unit sphere.

    Each point gets one spelling: longitude 180 instead of -180, and 0 at the poles.
    """
    valid = places.where("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
    lon = F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude") + 0.0)
    return (valid.withColumn("longitude", lon).withColumn("latitude", F.col("latitude") + 0.0)
            .withColumn("x", F.cos(F.radians("latitude")) * F.cos(F.radians("longitude")))
            .withColumn("y", F.cos(F.radians("latitude")) * F.sin(F.radians("longitude")))
            .withColumn("z", F.sin(F.radians("latitude"))))


def _haversine(a: str, b: str) -> Column:
    """A quarter of the squared straight distance of two points on the unit sphere."""
    across = F.sin(F.radians(F.col(f"{a}.latitude") - F.col(f"{b}.latitude")) / 2)
    along = F.sin(F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude")) / 2)
    return across * across + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * along * along


def _kilometres(haversine: Column) -> Column:
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def _cube(axis: str, level: Column) -> Column:
    return F.floor((F.col(axis) + 1) * F.pow(F.lit(2.0), level - 1)).cast("long")


def nearest_places(places: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The ``k`` places nearest to each place: ``key, rank, neighbour_id, distance_km``; ties by id.

    The smallest cube that holds a place and ``k`` others bounds how far away its neighbours can be.
    Cubes one level up are wider than that bound, so the place's own and the adjoining ones hold all
    of them. Of places at one point, the first ``k + 1`` ids are enough as neighbours. Few places
    share a large smallest cube, so no place is compared with many others for long, and dense and
    empty regions need no different settings. With ``k`` places or fewer, all others are returned.
    """
    points = located(places).select(F.col(key).alias("id"), "latitude", "longitude", "x", "y", "z")
    first = F.row_number().over(Window.partitionBy("latitude", "longitude").orderBy("id"))
    candidates = points.withColumn("_n", first).where(F.col("_n") <= k + 1).drop("_n")

    cube = ["level", "cx", "cy", "cz"]
    level = F.col("level")

    def in_cubes(rows: DataFrame, start: int) -> DataFrame:
        return (rows.withColumn("level", F.explode(F.sequence(F.lit(start), F.lit(LEVELS))))
                .select("*", _cube("x", level).alias("cx"), _cube("y", level).alias("cy"), _cube("z", level).alias("cz")))

    full = in_cubes(candidates, 1).groupBy(*cube).count().where(F.col("count") > k).drop("count")
    spots = candidates.select("latitude", "longitude", "x", "y", "z").dropDuplicates(["latitude", "longitude"])
    smallest = in_cubes(spots, 1).join(full, cube).groupBy("latitude", "longitude").agg(F.max("level").alias("smallest"))
    seekers = (points.join(smallest, ["latitude", "longitude"], "left")
               .withColumn("smallest", F.coalesce("smallest", F.lit(0)))
               .withColumn("level", F.greatest(F.col("smallest") - 1, F.lit(0))))
    # Squared diagonal of the smallest cube, with some room for rounding; without one, all places count.
    within = F.when(F.col("smallest") > 0, 3.000001 * F.pow(F.lit(4.0), 1 - F.col("smallest"))).otherwise(5.0)
    steps = F.sequence(F.lit(-1), F.lit(1))
    asked = (seekers.withColumn("within", within).withColumn("_x", F.explode(steps)).withColumn("_y", F.explode(steps))
             .withColumn("_z", F.explode(steps))
             .select("id", "latitude", "longitude", "within", "level", (_cube("x", level) + F.col("_x")).alias("cx"),
                     (_cube("y", level) + F.col("_y")).alias("cy"), (_cube("z", level) + F.col("_z")).alias("cz")))
    near = _haversine("a", "b")
    # The rows before the join are few bytes, by which too few tasks would be planned for it.
    tasks = max(places.sparkSession.sparkContext.defaultParallelism, -(-places.count() // TASK_PLACES))
    asked, held = (rows.repartition(tasks, *cube) for rows in (asked, in_cubes(candidates, 0)))
    met = (asked.alias("a").join(held.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in cube])
           .where((F.col("a.id") != F.col("b.id")) & (4 * near <= F.col("a.within")))
           .select(F.col("a.id").alias(key), F.col("b.id").alias("neighbour_id"), _kilometres(near).alias("distance_km")))
    order = Window.partitionBy(key).orderBy("distance_km", "neighbour_id")
    return (met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(key, "rank", "neighbour_id", "distance_km"))


def _segments(length: Column, parts: int) -> Column:
    """Start (from 0) and length of each of the ``parts`` nearly equal segments of a text of ``length``."""
    cut = lambda i: F.floor(length * i / parts).cast("int")
    return F.array(*[F.struct(F.lit(i).alias("part"), cut(i).alias("start"), (cut(i + 1) - cut(i)).alias("size"))
                     for i in range(parts)])


def _similar_nearby(spots: DataFrame, metres: float, edits: int) -> DataFrame:
    """Pairs ``src < dst`` of ``spots`` (``id, name`` and a location) within ``metres`` and ``edits``.

    Cut into ``edits + 1`` segments, the shorter of two similar names has a segment that the longer
    one holds unchanged, at most ``edits`` places away. The cube and that segment are the join's
    key, so a crowded place is not compared with itself as a whole.
    """
    reach = metres / 1000 / EARTH_RADIUS_KM
    width = _CUBE * reach
    size = F.length("name")
    place = ["id", "name", "latitude", "longitude"]
    cubes = [F.floor(F.col(axis) / width).cast("long").alias(f"c{axis}") for axis in "xyz"]
    shorter = (spots.withColumn("s", F.explode(_segments(size, edits + 1)))
               .select(*place, *cubes, size.alias("of"), F.col("s.part").alias("part"),
                       F.expr("substring(name, s.start + 1, s.size)").alias("piece")))
    longer = spots
    for axis in "xyz":  # a place near a face of its cube looks into the next one too
        low, high = (F.floor((F.col(axis) + side * 1.001 * reach) / width).cast("long") for side in (-1, 1))
        longer = longer.withColumn(f"c{axis}", F.explode(F.sequence(low, high)))
    longer = (longer.withColumn("of", F.explode(F.sequence(F.greatest(size - edits, F.lit(0)), size)))
              .withColumn("s", F.explode(_segments(F.col("of"), edits + 1)))
              .withColumn("at", F.explode(F.sequence(F.greatest(F.col("s.start") - edits, F.lit(0)), F.col("s.start") + edits)))
              .where(F.col("at") + F.col("s.size") <= size)
              .select(*place, "cx", "cy", "cz", "of", F.col("s.part").alias("part"),
                      F.expr("substring(name, at + 1, s.size)").alias("piece")).distinct())
    keys = ["cx", "cy", "cz", "of", "part", "piece"]
    return (shorter.alias("a").join(longer.alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in keys])
            .where((F.col("a.id") != F.col("b.id")) & (_kilometres(_haversine("a", "b")) <= metres / 1000)
                   & (F.levenshtein("a.name", "b.name", edits) >= 0))
            .select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst")).distinct())


def same_places(entries: DataFrame, key: str = "entry_id", metres: float = 100, edits: int = 2) -> DataFrame:
    """Groups of entries for the same place: ``key, group_id, group_size``.

    Two entries match if they lie within ``metres`` and their names, in lower case and without white
    space, differ by at most ``edits`` inserted, dropped or replaced characters. Chains of matches
    form a group, called after its smallest ``key``. Entries without a name or valid coordinates stay
    alone. Equal names at one point are compared as one.
    """
    name = F.regexp_replace(F.lower("name"), r"(?U)\s+", "")
    named = (located(entries.where("name IS NOT NULL")).select(F.col(key).alias("entry"), name.alias("name"), "latitude", "longitude", "x", "y", "z"))
    spot = ["name", "latitude", "longitude"]
    spots = named.groupBy(*spot).agg(F.min("entry").alias("id"), *[F.first(c).alias(c) for c in "xyz"])
    groups = connected_components(stored(_similar_nearby(spots, metres, edits), "matches"), spots.select(F.col("id").alias("vertex")))
    grouped = spots.join(groups, spots["id"] == groups["vertex"]).select(*spot, "community")
    members = (named.join(grouped, spot).select(F.col("entry").alias(key), F.col("community").alias("_group")))
    labelled = entries.select(key).join(members, key, "left").select(key, F.coalesce("_group", F.col(key)).alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return lookup(labelled, sizes, "group_id", key).select(key, "group_id", "group_size")
