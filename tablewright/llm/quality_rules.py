"""Quality rules whose cutoffs are chosen from labelled documents under a guaranteed risk.

Every document gets a score from 0 (nothing odd) to 1, the worst of a few plain signals. A
document is rejected when its score is above the cutoff of its stratum (its language).
Cutoffs are tried from the safest down. For each, an exact binomial test asks whether fewer
than ``max_risk`` of the good documents of the stratum would be rejected, given how many of
its labelled good ones are. The search stops at the first cutoff that fails the test, so
one stratum needs no further correction; the error level is divided by the number of strata
tested. With probability ``1 - error`` no stratum loses more than ``max_risk`` of its good
documents. A stratum with too few labels to prove this rejects nothing beyond the base rules.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tablewright.llm.common import documents, free_name, stored
from tablewright.session import table_path

MAX_RISK = 0.01
ERROR = 0.05
STEPS = 20
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
# Signal, the unit it is counted in, the share where its score starts to rise and where it reaches 1.
SIGNALS = (
    ("n_symbols", "n_words", 0.02, 0.5),
    ("n_marks", "n_words", 0.05, 0.5),
    ("n_capitals", "word_chars", 0.15, 0.6),
    ("n_dup_lines", "n_lines", 0.05, 0.5),
    ("n_repeat_words", "n_words", 0.02, 0.2),
)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a run of ``window`` words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes: dict[bytes, int] = {}
    word = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    if len(codes) == len(words):
        return 0
    run = word[:n]
    for k in range(1, window):
        # number the runs of k + 1 words, from the numbers of their first k words and their last word
        run = np.unique(run * len(codes) + word[k : k + n], return_inverse=True)[1]
    again = np.bincount(run)[run] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += again
    edges[window : window + n] -= again
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: bytes | None) -> tuple[int, ...]:
    """The figures named in ``COUNTS`` for one UTF-8 text."""
    text = text or b""
    words = text.split()
    solid = text.translate(None, SPACE)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        len(str(solid, "utf-8", "replace")),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(solid) - len(solid.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        solid.count(b"!"),
    )


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def _counted(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=list(COUNTS))


def counted(docs: DataFrame, name: str = "counts") -> DataFrame:
    """Add a struct of the figures in ``COUNTS``; a null text counts as empty."""
    return docs.withColumn(name, _counted(F.col("text").cast("binary")))


def base_failed(counts: str = "counts") -> Column:
    """Too few words, or too many of them in repeated runs."""
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)


def strictness(counts: str = "counts") -> Column:
    """The score in whole steps of 1 / ``STEPS``, rounded up: 0 for a document without any odd signal."""
    scores = []
    for signal, unit, start, full in SIGNALS:
        share = F.col(f"{counts}.{signal}") / F.greatest(F.col(f"{counts}.{unit}"), F.lit(1))
        scores.append((share - start) / (full - start))
    return F.ceil(F.least(F.greatest(*scores, F.lit(0.0)), F.lit(1.0)) * STEPS).cast("int")


def binomial_tail(rejected: int, good: int, risk: float) -> float:
    """The exact chance of at most ``rejected`` rejections among ``good`` documents at rate ``risk``."""
    if rejected >= good:
        return 1.0
    i = np.arange(1, rejected + 1)
    steps = np.log((good - i + 1) / i) + np.log(risk / (1 - risk))
    return float(min(1.0, np.exp(good * np.log1p(-risk) + np.concatenate(([0.0], np.cumsum(steps)))).sum()))


def select_cutoffs(scored: DataFrame, labels: DataFrame, max_risk: float = MAX_RISK, error: float = ERROR) -> DataFrame:
    """The lowest proven cutoff per stratum: columns ``stratum`` and ``cutoff``.

    ``scored`` has ``doc_id``, ``stratum`` and ``score`` of documents that pass the base
    rules; ``labels`` has ``doc_id`` and ``quality`` (1 is good). A document with several
    labels is good only if all say so; rows without a label, or with a null id, are unused.
    Only counts per stratum and score leave the table of labelled documents, which is joined
    by merging: to broadcast it, the driver would need a row per label in memory. A score is
    rejected when it is above the cutoff; strata without a proven cutoff are not returned.
    """

    @F.pandas_udf("double")
    def tail(rejected: pd.Series, good: pd.Series) -> pd.Series:
        return pd.Series([binomial_tail(int(k), int(n), max_risk) for k, n in zip(rejected, good)], dtype="float64")

    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    cells = scored.join(good.hint("merge"), "doc_id").groupBy("stratum", "score").count()
    totals = cells.groupBy("stratum").agg(F.sum("count").alias("good"), F.map_from_entries(F.collect_list(F.struct("score", "count"))).alias("by_score"))
    strata = F.count("*").over(Window.partitionBy(F.lit(0)))
    tried = totals.withColumn("strata", strata).select(
        "stratum", "good", "strata", "by_score", F.explode(F.sequence(F.lit(0), F.lit(STEPS - 1))).alias("cutoff")
    )
    above = F.aggregate(
        F.map_values(F.map_filter("by_score", lambda score, _: score > F.col("cutoff"))), F.lit(0).cast("long"), lambda a, n: a + n
    )
    tested = tried.withColumn("failed", (tail(above, F.col("good")) > error / F.col("strata")).cast("int"))
    safest_first = Window.partitionBy("stratum").orderBy(F.desc("cutoff"))
    proven = tested.withColumn("failures", F.sum("failed").over(safest_first)).where("failures = 0")
    return proven.groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def _cutoffs_of(scores: DataFrame, labels: DataFrame) -> DataFrame:
    passing = scores.where(~base_failed()).select("doc_id", "stratum", strictness().alias("score"))
    return stored(select_cutoffs(passing, labels), "cutoffs")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the base rules and the proven cutoff of their language.

    All columns and repeated rows are kept as they came. Null texts count as empty and are
    rejected; a null language is a stratum of its own.
    """
    name, stratum, cutoff = (free_name(docs, n) for n in ("counts", "stratum", "cutoff"))
    # stored with the texts, so that each text is counted once
    marked = stored(counted(docs, name), "counted")
    cutoffs = _cutoffs_of(marked.select("doc_id", F.col("lang").alias("stratum"), F.col(name).alias("counts")), labels)
    cutoffs = cutoffs.select(F.col("stratum").alias(stratum), F.col("cutoff").alias(cutoff))
    too_odd = F.col("lang").eqNullSafe(F.col(stratum)) & (strictness(name) > F.col(cutoff))
    return marked.where(~base_failed(name)).join(cutoffs, too_odd, "left_anti").drop(name)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts, whether it fails the base rules, and whether it is kept."""
    docs = documents(spark, data_dir).select("doc_id", "lang", "text")
    scores = stored(counted(docs).select("doc_id", F.col("lang").alias("stratum"), "counts"), "quality")
    cutoffs = _cutoffs_of(scores, spark.read.parquet(table_path(data_dir, "labels")))
    cutoffs = cutoffs.withColumnRenamed("stratum", "cut_stratum")
    judged = scores.join(cutoffs, F.col("stratum").eqNullSafe(F.col("cut_stratum")), "left")
    kept = ~base_failed() & (strictness() <= F.coalesce("cutoff", F.lit(STEPS)))
    return judged.select(
        "doc_id",
        *[F.col(f"counts.{c}").alias(c) for c in COUNTS[:5]],
        base_failed().alias("base_failed"),
        kept.alias("kept"),
        strictness().alias("score"),
        "cutoff",
    )
