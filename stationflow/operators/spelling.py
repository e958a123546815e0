"""Misspelt place names and the cities that were probably meant."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_name(name: Column) -> Column:
    """The name in Unicode form NFC and lower case, without white space around it."""
    def plain(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for names in batches:
            yield names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n).lower().strip())

    plain.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(plain, "string")(name)


def _distinct(names: DataFrame) -> DataFrame:
    return names.distinct().withColumn("plain", plain_name(F.col("name"))).where("plain <> ''")


def _near_pairs(names: DataFrame, cities: DataFrame, max_edits: int) -> DataFrame:
    """Pairs of ``plain`` texts within ``max_edits`` edits, as ``plain, city_plain, edits``.

    A text cut into one part more than there may be edits keeps one part
    unchanged, moved by at most ``max_edits`` places.  So each city is found
    under its parts, and each name looks for parts of texts of like length.
    """
    parts = F.sequence(F.lit(0), F.lit(max_edits))
    start = lambda length, part: F.floor(length * part / F.lit(max_edits + 1)).cast("int")
    cut = lambda text, at, until: F.xxhash64(F.substring(F.col(text), at + 1, until - at))
    size = F.length("city_plain")
    index = cities.select(F.col("plain").alias("city_plain")).distinct().withColumn("part", F.explode(parts)).select(
        "city_plain", size.alias("size"), "part", cut("city_plain", start(size, F.col("part")), start(size, F.col("part") + 1)).alias("piece"))
    moves = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    looked = names.select("plain").distinct().withColumn("size", F.explode(F.transform(moves, lambda m: F.length("plain") + m))).where(
        "size > 0").withColumn("part", F.explode(parts)).withColumn("move", F.explode(moves))
    at, until = start(F.col("size"), F.col("part")), start(F.col("size"), F.col("part") + 1)
    looked = looked.withColumns({"at": at + F.col("move"), "until": until + F.col("move")}).where(
        (F.col("at") >= 0) & (F.col("until") <= F.length("plain")))
    looked = looked.select("plain", "size", "part", cut("plain", F.col("at"), F.col("until")).alias("piece")).distinct()
    pairs = looked.join(index, ["size", "part", "piece"]).select("plain", "city_plain").distinct()
    return pairs.withColumn("edits", F.levenshtein("plain", "city_plain", max_edits)).where("edits >= 0")


def suggest_cities(names: DataFrame, catalog: DataFrame, max_edits: int = 2) -> DataFrame:
    """``name, city, edits, n_lines`` for each listed ``name`` that is no ``city`` of the catalog.

    Only the cities with the name's least number of edits come out, and only
    up to ``max_edits``.  Names are compared in Unicode form NFC, lower case
    and without white space around them.  ``n_lines`` counts the lines that
    hold the name.
    """
    cities = catalog.where("city is not null").select(F.col("city").alias("name")).distinct()
    lines = names.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("n_lines"))
    unknown = lines.join(cities, "name", "left_anti")
    asked, known = _distinct(unknown.select("name")), _distinct(cities)
    best = _near_pairs(asked, known, max_edits).groupBy("plain").agg(
        F.min("edits").alias("edits"), F.collect_list(F.struct("edits", "city_plain")).alias("all"))
    best = best.select("plain", "edits", F.explode(F.filter("all", lambda c: c["edits"] == F.col("edits"))["city_plain"]).alias("city_plain"))
    found = asked.join(best, "plain").join(known.select(F.col("name").alias("city"), F.col("plain").alias("city_plain")), "city_plain")
    return found.join(unknown, "name").select("name", "city", "edits", "n_lines")


# Tasks receive this module's helpers by value, so executors can run them
# without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
