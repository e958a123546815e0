"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import WORD, settle, uniform

#: Insults that count whatever the labels show: English, German, French, Spanish.
LEXICON = (
    "clown", "creep", "disgusting", "dumb", "filth", "fool", "garbage", "idiot", "imbecile", "jerk", "loser", "moron",
    "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless",
    "abschaum", "blöd", "dumm", "trottel", "versager", "crétin", "débile", "minable", "ordure", "basura", "estúpido",
    "idiota", "imbécil", "inútil",
)
#: Second-person words in the same languages.
YOU = ("you", "your", "you're", "u", "du", "dein", "ihr", "tu", "ton", "vous", "tú", "usted")
FEATURES = ("insults", "insult_density", "stems", "stem_density", "aimed", "capitals", "marks", "obfuscated", "disguised")


def learned_stems(sample: DataFrame, most: int = 60) -> list[str]:
    """Beginnings of words, three to six letters, that are much more frequent in texts labelled 1.

    ``sample`` has ``text`` and ``label``.  A stem counts if its rate there is
    at least five times the rate in other texts and three texts have it.
    Stems that only lengthen another are left out.
    """
    words = sample.select("label", F.xxhash64("text").alias("at"),
                          F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counts = words.groupBy("label", "at", F.substring("word", 1, 6).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    total = {r["label"]: r["n"] for r in counts.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if len(total) < 2:
        return []
    cut = F.array_distinct(F.array(*[F.substring("word", 1, k) for k in (3, 4, 5, 6)]))
    bad = F.col("label") == 1
    rates = counts.select("label", "at", "n", F.explode(cut).alias("stem")).groupBy("stem").agg(
        F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("hits"), F.sum(F.when(bad, 0).otherwise(F.col("n"))).alias("other"),
        F.count_distinct(F.when(bad, F.col("at"))).alias("texts"))
    ratio = (F.col("hits") / total[1.0]) / ((F.col("other") + 1) / total[0.0])
    best = rates.where((F.col("texts") >= 3) & (ratio >= 5)).orderBy(-F.col("hits") * F.log(ratio), "stem").limit(4 * most).collect()
    chosen: list[str] = []
    for r in best:
        if not any(r["stem"].startswith(c) or c.startswith(r["stem"]) for c in chosen):
            chosen.append(r["stem"])
    return chosen[:most]


def features(text: Column, stems: list[str]) -> list[Column]:
    """The ``FEATURES`` of a text; NULL counts as empty and has zeros.

    Insults and learned ``stems`` with their densities, insults within three
    words of a second-person word, rates of words in capitals, of ! and ? and
    of words with a digit or sign inside, and insults that show only once
    such signs are read as letters.
    """
    text = F.coalesce(text, F.lit(""))
    bad, you, near = rf"(?<!\p{{L}})(?:{'|'.join(LEXICON)})s?(?!\p{{L}})", rf"\b(?:{'|'.join(YOU)})\b", r"(?:\W+\w+){0,3}\W+"
    insults = F.regexp_count(text, F.lit(f"(?iu){bad}"))
    begun = F.regexp_count(text, F.lit(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(map(re.escape, stems))})")) if stems else F.lit(0)
    words = F.greatest(F.regexp_count(text, F.lit(WORD)), F.lit(1))
    aimed = F.when(insults > 0, F.regexp_count(text, F.lit(f"(?iu){you}{near}{bad}|{bad}{near}{you}"))).otherwise(0)
    inside = F.regexp_count(text, F.lit(r"\b\p{L}+[0-9@$!*]+\p{L}+"))
    plain = F.translate(F.lower(text), "013457@$!", "oieastasi")
    disguised = F.when(inside > 0, F.regexp_count(plain, F.lit(bad)) - insults).otherwise(0)
    marks = F.length(F.regexp_replace(text, "[^!?]+", ""))
    return [c.cast("double").alias(n) for n, c in zip(FEATURES, (
        insults, insults / words, begun, begun / words, aimed, F.regexp_count(text, F.lit(r"\b\p{Lu}{2,}\b")) / words,
        marks / words, inside / words, disguised))]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
          rows: int = 8000, seed: int = 5) -> Callable[[DataFrame], DataFrame]:
    """A function that scores documents: it returns them as struct ``row`` with ``score``, from 0 to 1.

    Learns from at most about ``rows`` labelled documents: stems and trees
    from seven tenths of them, the calibration from the rest.  With labels of
    one kind only, or none, the score is their mean, or 0.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("known"), F.col(label).cast("double").alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(uniform(seed, F.col("known")) < share)
    # The sample's size is bounded by ``rows``.
    texts = settle(docs.join(F.broadcast(chosen), docs[key] == F.col("known")).select(
        F.coalesce(docs[text], F.lit("")).alias("text"), "label", (uniform(seed + 1, F.col("known")) < 0.7).alias("fit")),
        "toxicity_texts")
    kinds = {(r["fit"], r["label"]) for r in texts.select("fit", "label").distinct().collect()}

    def scored(docs: DataFrame, stems: list[str], score: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *features(docs[text], stems))
        return score(rows).select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))

    if len({k for _, k in kinds}) < 2:
        mean = float(texts.agg(F.avg("label")).first()[0] or 0.0)
        return lambda docs: scored(docs, [], lambda df: df.withColumn("score", F.lit(mean)))
    split = len(kinds) == 4  # else too few rows to hold any back
    stems = learned_stems(texts.where("fit") if split else texts)
    seen = settle(texts.select("label", "fit", *features(F.col("text"), stems)), "toxicity_features")
    pack = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=seed, minInstancesPerNode=2).fit(
        pack.transform(seen.where("fit") if split else seen))

    def raw(df: DataFrame) -> DataFrame:
        found = trees.transform(pack.transform(df))
        return found.withColumn("raw", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")

    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
        raw(seen.where("not fit") if split else seen))
    return lambda docs: scored(docs, stems, lambda df: curve.transform(raw(df)))
