"""What the corpus operators share: written intermediate tables and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.session import new_work_dir

#: A word: a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: what follows reads the table, also after the loss of
    an executor, and no expensive step runs twice.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def uniform(seed: int, *key: Column) -> Column:
    """A number from 0 up to 1 that depends on ``key`` and ``seed`` alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 30)) / F.lit(float(1 << 30))


def label_sample(rows: DataFrame, key: str, label: str, per_label: int, seed: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    Reads only ``key`` and ``label`` to find the shares; labels are few.
    """
    counts = rows.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        if row[label] is not None:
            share = F.when(F.col(label) == F.lit(row[label]),
                           F.lit(min(1.0, per_label / row["count"]))).otherwise(share)
    return rows.where(uniform(seed, F.col(key)) < share)
