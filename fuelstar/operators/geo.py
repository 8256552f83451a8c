"""Coordinates for station addresses from a gazetteer table.

Lookup keys on both sides are trimmed and lower-cased.  A gazetteer place
counts only with both coordinates; when a place occurs several times the
smallest latitude, then the smallest longitude, is taken, so each key has one
pair.  The pair always comes whole from one gazetteer row: it travels as one
struct and is never assembled from two places.

All joins are equi-joins on the lookup key between de-duplicated tables; the
planner broadcasts a side only when its measured size allows (adaptive
execution), otherwise it shuffles both sides on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelstar.functions.text import strip_whitespace


def lookup_key(c: Column | str) -> Column:
    """The comparison form of a place: trimmed of Unicode white space and lower-cased."""
    return F.lower(strip_whitespace(c))


def gazetteer_pairs(gazetteer: DataFrame) -> DataFrame:
    """One row per lookup key: ``key``, ``pair`` (struct of latitude, longitude)."""
    usable = gazetteer.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return usable.groupBy(lookup_key("place").alias("key")).agg(
        F.min(F.struct(F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude"))).alias("pair")
    )


def geocode_with_fallback(pairs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates per (address, suburb) pair: by address, else by suburb, else none.

    Columns: ``address, suburb, latitude, longitude, matched_by`` where
    ``matched_by`` is 'address', 'suburb' or NULL.
    """
    places = gazetteer_pairs(gazetteer)
    by_address = places.select(F.col("key").alias("_akey"), F.col("pair").alias("_apair"))
    by_suburb = places.select(F.col("key").alias("_skey"), F.col("pair").alias("_spair"))
    keyed = pairs.select("address", "suburb", lookup_key("address").alias("_akey"), lookup_key("suburb").alias("_skey"))
    joined = keyed.join(by_address, "_akey", "left").join(by_suburb, "_skey", "left")
    pair = F.coalesce("_apair", "_spair")
    matched = F.when(F.col("_apair").isNotNull(), "address").when(F.col("_spair").isNotNull(), "suburb")
    return joined.select(
        "address",
        "suburb",
        pair.getField("latitude").alias("latitude"),
        pair.getField("longitude").alias("longitude"),
        matched.alias("matched_by"),
    )


def address_coordinates(address_suburbs: DataFrame, gazetteer: DataFrame | None = None, places: DataFrame | None = None) -> DataFrame:
    """One coordinate pair per distinct address.

    ``address_suburbs`` holds trimmed ``address`` and ``suburb`` pairs.  The
    address's own pair wins; else, among its suburbs with a pair, the one first
    in ascending lower-cased order; else both NULL.  Columns:
    ``Address, Latitude, Longitude``.  Pass ``places`` (from
    ``gazetteer_pairs``) instead of ``gazetteer`` to reuse one lookup table.
    """
    if places is None:
        places = gazetteer_pairs(gazetteer)
    addresses = address_suburbs.select("address").distinct()
    own = addresses.join(
        places.select(F.col("key").alias("_akey"), F.col("pair").alias("_apair")),
        lookup_key("address") == F.col("_akey"),
        "left",
    ).select("address", "_apair")
    suburb_pairs = (
        address_suburbs.select("address", lookup_key("suburb").alias("_skey"))
        .where(F.col("_skey").isNotNull())
        .distinct()
        .join(places.select(F.col("key").alias("_skey"), F.col("pair").alias("_spair")), "_skey")
        .groupBy("address")
        .agg(F.min(F.struct("_skey", "_spair")).getField("_spair").alias("_spair"))
    )
    joined = own.join(suburb_pairs, "address", "left")
    pair = F.coalesce("_apair", "_spair")
    return joined.select(
        F.col("address").alias("Address"),
        pair.getField("latitude").alias("Latitude"),
        pair.getField("longitude").alias("Longitude"),
    )


EARTH_RADIUS_KM = 6371.0


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def grid_cell(latitude: Column, longitude: Column, km: float) -> list[Column]:
    """The cube of side ``km`` that holds a point of the globe, as three whole numbers.

    Points at most ``km`` apart lie in the same or in touching cubes, at the
    poles and across the date line too.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    xyz = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(v * (EARTH_RADIUS_KM / km)) for v in xyz]


def near_pairs(few: DataFrame, many: DataFrame, km: float, by: Sequence[str] = ()) -> DataFrame:
    """Pairs of rows at most ``km`` apart, with ``distance_km``.

    Both tables have ``latitude`` and ``longitude``, which are dropped.  Rows
    of ``few`` meet those of ``many`` in their own and the touching grid cells
    by an equi-join; only these distances are worked out.  Columns named in
    ``by`` must be equal too.
    """
    here = grid_cell(F.col("latitude"), F.col("longitude"), km)
    left = few.withColumnsRenamed({"latitude": "_lat1", "longitude": "_lon1"})
    cells = grid_cell(F.col("_lat1"), F.col("_lon1"), km)
    for name, cell in zip(("_x", "_y", "_z"), cells, strict=True):
        left = left.withColumn(name, F.explode(F.sequence(cell - 1, cell + 1)))
    right = many.withColumns(dict(zip(("_x", "_y", "_z"), here, strict=True)))
    away = distance_km(F.col("_lat1"), F.col("_lon1"), F.col("latitude"), F.col("longitude"))
    pairs = left.join(right, ["_x", "_y", "_z", *by]).withColumn("distance_km", away).where(F.col("distance_km") <= km)
    return pairs.drop("_x", "_y", "_z", "_lat1", "_lon1", "latitude", "longitude")
