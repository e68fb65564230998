"""One row per artist from catalog records that disagree about names and places."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatstar.operators.core import DISTINCT_RECORDS_SQL, distinct_records


def artists_master(song_feed: DataFrame) -> DataFrame:
    """Per artist_id the name, location and coordinates that most of its distinct records
    give, with its number of songs and of spellings (``variants``).

    Blank locations and half coordinates do not count.  On equal counts the smaller value
    wins; an attribute that no record gives is NULL.
    """
    records = distinct_records(song_feed)
    name, location, latitude, longitude = (F.col(f"artist_{c}") for c in ("name", "location", "latitude", "longitude"))

    def value(kind: str, given: Column, text: Column, lat: Column, lon: Column) -> Column:
        fields = F.lit(kind).alias("kind"), text.alias("text"), lat.alias("latitude"), lon.alias("longitude")
        return F.when(given, F.struct(*fields))

    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = F.array(
        value("name", name.isNotNull(), name, no_number, no_number),
        value("location", location.rlike(r"(?U)\S"), location, no_number, no_number),
        value("place", latitude.isNotNull() & longitude.isNotNull(), no_text, latitude, longitude),
    )
    counts = records.select("artist_id", F.explode(values).alias("value")).where("value IS NOT NULL").groupBy("artist_id", "value").count()
    ranked = F.struct((-F.col("count")).alias("n"), "value")

    def best(kind: str) -> Column:
        return F.min(F.when(F.col("value.kind") == kind, ranked)).alias(kind)

    chosen = counts.groupBy("artist_id").agg(best("name"), best("location"), best("place"))
    totals = records.groupBy("artist_id").agg(
        F.count_distinct("song_id").alias("songs"),
        F.count_distinct(F.struct(name, location, latitude, longitude)).alias("variants"),
    )
    return totals.join(chosen, "artist_id", "left").select(
        "artist_id", F.col("name.value.text").alias("name"), F.col("location.value.text").alias("location"),
        F.col("place.value.latitude").alias("latitude"), F.col("place.value.longitude").alias("longitude"), "songs", "variants",
    )


# Reference SQL (DuckDB).
ARTISTS_MASTER_SQL = rf"""
WITH r AS ({DISTINCT_RECORDS_SQL}),
     n AS (SELECT artist_id, artist_name, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) AS k
           FROM r WHERE artist_name IS NOT NULL GROUP BY artist_id, artist_name),
     l AS (SELECT artist_id, artist_location, row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) AS k
           FROM r WHERE regexp_matches(artist_location, '\S') GROUP BY artist_id, artist_location),
     c AS (SELECT artist_id, artist_latitude, artist_longitude,
                  row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_latitude, artist_longitude) AS k
           FROM r WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL
           GROUP BY artist_id, artist_latitude, artist_longitude),
     t AS (SELECT artist_id, count(DISTINCT song_id) AS songs,
                  count(DISTINCT row(artist_name, artist_location, artist_latitude, artist_longitude)) AS variants
           FROM r GROUP BY artist_id)
SELECT t.artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude, artist_longitude AS longitude,
       songs, variants
FROM t LEFT JOIN n ON n.artist_id = t.artist_id AND n.k = 1 LEFT JOIN l ON l.artist_id = t.artist_id AND l.k = 1
       LEFT JOIN c ON c.artist_id = t.artist_id AND c.k = 1
"""
