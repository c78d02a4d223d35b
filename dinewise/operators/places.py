"""Restaurants near each other, found by a join over grid cells.

Places become points on a sphere in three dimensions, cut into cubes as wide as
the search distance.  Whatever lies within that distance is in the same cube or
one that touches it, also at the poles and across the date line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_METRES = 6_371_000
RIVAL_METRES = 1000


def distance_sql(a: str, b: str) -> str:
    """SQL: great-circle metres between the ``latitude`` and ``longitude`` of ``a`` and ``b``."""
    north, east = (f"pow(sin(radians({b}.{c} - {a}.{c}) / 2), 2)" for c in ("latitude", "longitude"))
    return f"2 * {EARTH_METRES} * asin(sqrt(least(1, {north} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {east})))"


def _cell(metres: float, reach: int = 0) -> str:
    """SQL: the cube of a place, or an array of all cubes up to ``reach`` away from it."""
    x = "cos(radians(latitude)) * cos(radians(longitude))", "cos(radians(latitude)) * sin(radians(longitude))", "sin(radians(latitude))"
    own = [f"CAST(floor({c} * {EARTH_METRES} / {metres}) AS long)" for c in x]
    if not reach:
        return f"struct({', '.join(f'{c} AS {name}' for c, name in zip(own, 'xyz', strict=True))})"
    near = f"sequence(-{reach}L, {reach}L)"
    cube = ", ".join(f"{c} + d{name} AS {name}" for c, name in zip(own, "xyz", strict=True))
    return f"flatten(flatten(transform({near}, dx -> transform({near}, dy -> transform({near}, dz -> struct({cube}))))))"


def _cells_within(metres: float, width: float) -> str:
    """SQL: an array of the cubes, ``width`` metres wide, that lie at least partly within ``metres`` of a place."""
    x = "cos(radians(latitude)) * cos(radians(longitude))", "cos(radians(latitude)) * sin(radians(longitude))", "sin(radians(latitude))"
    # A metre more, so that rounding loses no neighbour.
    spans = [
        f"sequence(CAST(floor(({c} * {EARTH_METRES} - {metres + 1}) / {width}) AS long), CAST(floor(({c} * {EARTH_METRES} + {metres + 1}) / {width}) AS long))"
        for c in x
    ]
    return f"flatten(flatten(transform({spans[0]}, x -> transform({spans[1]}, y -> transform({spans[2]}, z -> struct(x, y, z))))))"


def nearby_rivals(restaurants: DataFrame, metres: float = RIVAL_METRES) -> DataFrame:
    """``business_id, rivals, rivals_avg_stars, nearest_id, nearest_m`` for each restaurant with a location.

    ``restaurants`` has ``business_id, latitude, longitude, stars``.  Rivals are
    the others within ``metres``; of equally near ones, the smallest id is the
    nearest.  Restaurants at one point, such as a food hall, are compared with
    others as one place.
    """
    rows = restaurants.select("business_id", "latitude", "longitude", "stars").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    place = ["latitude", "longitude"]
    points = rows.groupBy(place).agg(
        F.count(F.lit(1)).alias("here"), F.sum("stars").alias("stars_here"), F.count("stars").alias("rated_here"),
        F.min("business_id").alias("first_id"),
    )
    seconds = rows.join(points.select(*place, "first_id"), place).where("business_id != first_id")
    points = points.join(seconds.groupBy(place).agg(F.min("business_id").alias("second_id")), place, "left")
    a = points.select(*place, F.explode(F.expr(_cell(metres, 1))).alias("cell")).alias("a")
    b = points.withColumn("cell", F.expr(_cell(metres))).alias("b")
    # Spark takes the rows around each place for as few as the places, and would send them all through the driver.
    near = a.hint("merge").join(b, "cell").where("a.latitude != b.latitude OR a.longitude != b.longitude")
    near = near.selectExpr("a.latitude", "a.longitude", "here", "stars_here", "rated_here", "first_id", f"{distance_sql('a', 'b')} AS metres")
    around = near.where(F.col("metres") <= metres).groupBy(place).agg(
        F.sum("here").alias("others"), F.sum("stars_here").alias("stars_there"), F.sum("rated_here").alias("rated_there"),
        F.min(F.struct("metres", F.col("first_id").alias("id"))).alias("next"),
    )
    found = rows.join(points.join(around, place, "left"), place).selectExpr(
        "business_id",
        "here - 1 + coalesce(others, 0) AS rivals",
        "coalesce(stars_here, 0) - coalesce(stars, 0) + coalesce(stars_there, 0) AS total",
        "rated_here - IF(stars IS NULL, 0, 1) + coalesce(rated_there, 0) AS rated",
        "least(next, IF(here > 1, struct(0.0D AS metres, IF(business_id = first_id, second_id, first_id) AS id), NULL)) AS nearest",
    )
    return found.selectExpr(
        "business_id", "rivals", "IF(rated > 0, total / rated, NULL) AS rivals_avg_stars",
        "nearest.id AS nearest_id", "nearest.metres AS nearest_m",
    )


# A name of n characters may differ in n / 5 of them.  Cut into n div 5 + 1 parts, one part is then left as it is.
_EDITS = "length({0}) div 5"
_PART = "CASE WHEN length({0}) < 2 THEN 1 WHEN length({0}) < 10 THEN 2 WHEN length({0}) < 20 THEN 3 ELSE 4 END"
LISTED_TWICE_METRES = 300
#: Width of the cubes in which names are compared, in search distances: most places then reach few cubes.
_NAME_CELL = 4


def duplicate_businesses(business: DataFrame, metres: float = LISTED_TWICE_METRES) -> DataFrame:
    """``business_id, other_id, edits, metres`` for businesses that are probably listed twice.

    These lie within ``metres`` of each other, and at most a fifth of the longer
    name has to be edited to get the other; only letters and digits count, in
    lower case.  Each pair is given once, the smaller id first.  Businesses
    without a location or without letters and digits in their name are left out.

    All such pairs are found: the names of a pair share a few characters at
    nearly the same position, so only neighbours that do are compared.
    """
    named = business.where("latitude IS NOT NULL AND longitude IS NOT NULL").selectExpr(
        "business_id", "latitude", "longitude", r"regexp_replace(lower(name), '[^\\p{L}\\p{Nd}]', '') AS name"
    ).where("name != ''")
    parts, size = f"({_EDITS.format('name')} + 1)", _PART.format("name")
    # The start of each part of the longer name, in the cells around it.
    starts = f"transform(sequence(0, CAST({parts} AS int) - 1), i -> CAST(i * length(name) div {parts} AS int))"
    longer = named.selectExpr("*", f"explode(transform({starts}, p -> struct(p AS at, substr(name, p + 1, {size}) AS part))) AS p")
    longer = longer.selectExpr("*", f"explode({_cells_within(metres, _NAME_CELL * metres)}) AS cell").selectExpr("*", "p.part AS part").alias("b")
    # Every run of that many characters in the shorter one, whose partner may be a quarter longer.
    reach = "repeat('x', CAST(length(name) + length(name) div 4 AS int))"
    sizes = f"array_distinct(array({size}, {_PART.format(reach)}))"
    runs = f"flatten(transform({sizes}, n -> transform(sequence(0, greatest(length(name) - n, 0)), q -> struct(q AS at, substr(name, q + 1, n) AS part))))"
    shorter = named.selectExpr("*", f"{_cell(_NAME_CELL * metres)} AS cell", f"explode({runs}) AS p").selectExpr("*", "p.part AS part").alias("a")
    edits = _EDITS.format("b.name")
    shift, extra = "(b.p.at - a.p.at)", "(length(b.name) - length(a.name))"
    # A business has dozens of rows on either side, far more than Spark estimates; none of them goes through the driver.
    near = shorter.hint("merge").join(longer, ["cell", "part"]).where(
        f"a.business_id != b.business_id AND {extra} >= 0 AND abs({shift}) + abs({extra} - {shift}) <= {edits}"
    )
    pairs = near.selectExpr(
        "least(a.business_id, b.business_id) AS business_id", "greatest(a.business_id, b.business_id) AS other_id",
        f"levenshtein(a.name, b.name, CAST({edits} AS int)) AS edits",
        f"IF(a.business_id < b.business_id, {distance_sql('a', 'b')}, {distance_sql('b', 'a')}) AS metres",
    )
    return pairs.where(f"edits >= 0 AND metres <= {metres}").distinct()
