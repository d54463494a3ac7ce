"""Quality classifier: document scores learned from preference pairs.

A Bradley-Terry model: the chance that one document is preferred to another is the
logistic function of their score difference. With a linear score that is a logistic
regression, without intercept, on feature differences. The cut between keeping and
rejecting comes from score quantiles of the training documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.llm.common import bind, words

# Partners drawn for each document.
PAIRS_PER_ROW = 3
# Documents that are numbered together in one task.
PARTNER_BUCKET = 10_000
# Share of each side's training scores that may lie beyond the cut.
TAIL = 0.01
# Documents that score at least this much are kept.
KEEP_SCORE = 0.3


# Signs counted per character: capitals, digits, symbols, shouting, cell borders, stops.
SIGNS = (r"\p{Lu}", r"[0-9]", r"[#*$%&<>~^=_{}\\]", r"[!?]", r"\|", r"[.,;:]")
N_FEATURES = len(SIGNS) + 4


def text_features(text: Column) -> Column:
    """Shares of letters, signs and repeats in the whole text, as an array of doubles."""
    content = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(content), F.lit(1))

    def shares(own: Column) -> Column:
        size = F.size(own)
        count = F.greatest(size, F.lit(1))
        doubled = F.filter(own, lambda word, i: (i > 0) & (word == F.get(own, i - 1)))
        features = [
            *[F.regexp_count(content, F.lit(sign)) / chars for sign in SIGNS],
            F.size(doubled) / count,
            F.size(F.array_distinct(own)) / count,
            F.least(chars / count, F.lit(40)) / 10,
            F.log1p(size.cast("double")) / 10,
        ]
        return F.array(*[f.cast("double") for f in features])

    return bind(words(text), shares)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the raw score at which documents start to be kept."""

    weights: tuple[float, ...]
    cut: float

    def raw(self, features: Column) -> Column:
        products = F.zip_with(features, F.lit(np.array(self.weights)), lambda x, w: x * w)
        return F.aggregate(products, F.lit(0.0), lambda total, x: total + x)

    def score(self, features: Column) -> Column:
        """0 to 1; the cut maps to ``KEEP_SCORE``."""
        shift = math.log(KEEP_SCORE / (1 - KEEP_SCORE))
        return 1 / (1 + F.exp(-(self.raw(features) - self.cut + shift)))


def _partners(choosing: DataFrame, offered: DataFrame, key: str, bucket_rows: int) -> DataFrame:
    """``PAIRS_PER_ROW`` partners for every choosing document: both documents' features and ``draw``.

    The offered are numbered within buckets of about ``bucket_rows``. Hashes choose the
    bucket and the number of each partner, so no task sees all documents.
    """
    buckets = max(1, math.ceil(offered.count() / bucket_rows))
    dealt = offered.select(
        key, F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket"), F.col("features").alias("other")
    )
    order = Window.partitionBy("bucket").orderBy(F.xxhash64(key), key)
    other = dealt.select("bucket", (F.row_number().over(order) - 1).cast("long").alias("partner"), "other")
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    draws = F.explode(F.sequence(F.lit(0), F.lit(PAIRS_PER_ROW - 1)))
    own = (
        choosing.select(key, F.col("features").alias("own"), draws.alias("draw"))
        .withColumn("hash", F.xxhash64(key, "draw"))
        .withColumn("bucket", F.pmod("hash", F.lit(buckets)))
        .join(sizes, "bucket")
        .withColumn("partner", F.expr(f"pmod(hash DIV {buckets}, size)"))
    )
    return own.join(other, ["bucket", "partner"]).select("own", "other", "draw")


def preference_pairs(rows: DataFrame, key: str, bucket_rows: int = PARTNER_BUCKET) -> DataFrame:
    """Feature differences of preferred and rejected documents, half of them reversed.

    Documents of both sides draw partners from the other, so each one takes part.
    """
    preferred, rejected = rows.where("label = 1"), rows.where("label = 0")
    drawn = _partners(preferred, rejected, key, bucket_rows).toDF("better", "worse", "draw").unionByName(
        _partners(rejected, preferred, key, bucket_rows).toDF("worse", "better", "draw")
    )
    sign = F.when(F.col("draw") % 2 == 0, 1.0).otherwise(-1.0)
    difference = F.zip_with("better", "worse", lambda a, b: (a - b) * sign)
    return drawn.select(array_to_vector(difference).alias("features"), F.when(sign > 0, 1.0).otherwise(0.0).alias("label"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the scores and the cut on all labelled documents.

    ``labels`` holds ``key`` and ``label`` (1 preferred, 0 rejected; NULL is ignored).
    Texts are measured before labels are joined, so that only the measures are shuffled.
    Without documents of both labels there is nothing to prefer: every score is then 0.5.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label")).distinct()
    measured = docs.select(key, text_features(F.col(text)).alias("features"))
    rows = measured.join(known, key).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return QualityModel((0.0,) * N_FEATURES, math.log(KEEP_SCORE / (1 - KEEP_SCORE)))
        pairs = preference_pairs(rows, key)
        fitted = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
        model = QualityModel(tuple(float(w) for w in fitted.coefficients), 0.0)
        scored = rows.select("label", model.raw(F.col("features")).alias("raw"))
        tails = {
            r["label"]: r["q"]
            for r in scored.groupBy("label")
            .agg(F.percentile("raw", F.array(F.lit(TAIL), F.lit(1 - TAIL))).alias("q"))
            .collect()
        }
        return QualityModel(model.weights, (tails[1][0] + tails[0][1]) / 2)
    finally:
        rows.unpersist()


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1: keep) to every row.

    NULL and empty texts are scored like any other, by their zero shares. Rows are
    scored one by one; columns of the same names are replaced.
    """
    scored = docs.withColumn("score", model.score(text_features(F.col(text))))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))
