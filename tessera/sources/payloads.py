"""Flatten stored API payloads (JSON text) into typed rows with declared schemas.

Bodies are parsed with ``from_json`` against an explicit schema plus a
corrupt-record column, so invalid JSON is detected per row without a second
parse and without schema inference over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

NAMED = T.ArrayType(T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())]))

DETAILS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.IntegerType()),
    T.StructField("tagline", T.StringType()),
    T.StructField("genres", NAMED),
    T.StructField("production_companies", T.ArrayType(T.StructType([
        T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
        T.StructField("origin_country", T.StringType())]))),
    T.StructField("production_countries", T.ArrayType(T.StructType([
        T.StructField("iso_3166_1", T.StringType()), T.StructField("name", T.StringType())]))),
    T.StructField("spoken_languages", T.ArrayType(T.StructType([
        T.StructField("english_name", T.StringType()), T.StructField("iso_639_1", T.StringType()),
        T.StructField("name", T.StringType())]))),
    T.StructField("credits", T.StructType([
        T.StructField("cast", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("character", T.StringType()),
            T.StructField("order", T.IntegerType())]))),
        T.StructField("crew", T.ArrayType(T.StructType([
            T.StructField("job", T.StringType()), T.StructField("name", T.StringType()),
            T.StructField("department", T.StringType())]))),
    ])),
    T.StructField(CORRUPT, T.StringType()),
])

LISTING_RECORD = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("original_title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("poster_path", T.StringType()),
    T.StructField("backdrop_path", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
    T.StructField("adult", T.BooleanType()),
    T.StructField("video", T.BooleanType()),
    T.StructField("original_language", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("page", T.IntegerType()),
    T.StructField("total_pages", T.IntegerType()),
    T.StructField("total_results", T.LongType()),
    T.StructField("results", T.ArrayType(LISTING_RECORD)),
    T.StructField(CORRUPT, T.StringType()),
])

_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def parse_json(body: str | Column, schema: T.StructType) -> Column:
    """Parse JSON text against ``schema`` (which must hold the corrupt-record column)."""
    c = F.col(body) if isinstance(body, str) else body
    return F.from_json(c, schema, _OPTS)


def is_valid(parsed: str | Column, body: str | Column) -> Column:
    """True when the body is non-null and parsed without a corrupt record."""
    p = F.col(parsed) if isinstance(parsed, str) else parsed
    b = F.col(body) if isinstance(body, str) else body
    return b.isNotNull() & p.isNotNull() & p[CORRUPT].isNull()


def names(arr: Column, field: str = "name") -> Column:
    """Field of every struct of an array, in list order; empty list when missing."""
    return F.coalesce(F.transform(arr, lambda x: x[field]), F.array().cast("array<string>"))


def last_wins_map(entries: Column, key: str, value: str) -> Column:
    """Map ``key -> value`` where a later entry with the same key replaces an earlier one.

    Keys keep the order of their first appearance; entries with a null key are
    skipped (a map cannot hold them).
    """
    e = F.filter(F.coalesce(entries, F.array()), lambda x: x[key].isNotNull())
    keys = F.array_distinct(F.transform(e, lambda x: x[key]))
    vals = F.transform(keys, lambda k: F.element_at(F.filter(e, lambda x: x[key] == k), -1)[value])
    return F.map_from_arrays(keys, vals)


def zip_arrays(*arrays: Column) -> Column:
    """Position-wise zip that stops at the shortest array (a missing array counts as empty)."""
    filled = [F.coalesce(a, F.array()) for a in arrays]
    n = F.least(*[F.size(a) for a in filled])
    zipped = F.arrays_zip(*filled)
    return F.slice(zipped, 1, n)
