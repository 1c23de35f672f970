"""Quality rules: plain limits first, then robust multivariate outliers.

Each document gets a vector of transformed text statistics. For every language
and source the minimum-covariance-determinant estimate finds the half of the
documents that lies closest together; a document is rejected when its
Mahalanobis distance from that half is beyond the cut-off. Concentration steps
run as aggregations over all documents, so a source that holds most rows is
summed by many tasks and nothing is sampled.

Defined results: a null or empty text has no words and fails the base rule; a
null language or source forms its own group; repeated rows are judged alike; a
group with too few documents that pass the base rule is judged with all other
such groups together, and if those are too few as well, the base rule alone decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm import blocks
from staffwise.llm.frames import documents, rows_without, written

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
PUNCTUATION = np.isin(np.arange(256), np.frombuffer(b"!\"'(),-./:;?@[\\]^_`{}~+=", np.uint8))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_punctuation"]

#: Documents passing the base rule that a group needs for an estimate of its own.
MIN_GROUP = 200
CONCENTRATION_STEPS = 3
#: Square of the largest distance kept. For normal data with these six
#: statistics a chi-square value this large is met about once in 10^7 rows;
#: text statistics have longer tails, so the cut-off leaves them room.
MAX_DISTANCE = 60.0
#: Spread below which a statistic is treated as constant, per statistic.
LEAST_SPREAD = {"x_length": 0.5, "x_word": 0.1, "x_symbols": 0.2, "x_lines": 0.3, "x_repeats": 0.15, "x_marks": 0.2}
STATISTICS = list(LEAST_SPREAD)


def count_block(b: blocks.TextBlock) -> dict[str, np.ndarray]:
    """The counts of each text in a block, exact over whole texts."""
    data, offs = b.data, b.offsets
    characters = (data & 0xC0) != 0x80
    out = {
        "n_words": b.word_counts(),
        "word_chars": blocks.per_text(characters & b.is_word, offs),
        "n_symbols": blocks.per_text(SYMBOLS[data], offs),
        "n_upper": blocks.per_text(UPPER[data], offs),
        "n_punctuation": blocks.per_text(PUNCTUATION[data], offs),
    }
    # Lines: cut at newlines and at text ends, then keep those that hold a word.
    newlines = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([offs[:-1], newlines + 1]))
    starts = starts[starts < len(data)]
    ends = np.empty_like(starts)
    ends[:-1], ends[-1:] = starts[1:], len(data)
    ends = ends - ((data[ends - 1] == 0x0A) if len(ends) else 0)
    filled = np.searchsorted(b.word_starts, ends) > np.searchsorted(b.word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(offs, starts, "right") - 1
    keys = np.sort(blocks.keyed(text, b.fingerprints(starts, ends)))
    again = keys[1:][keys[1:] == keys[:-1]]
    out["n_dup_lines"] = np.bincount((again >> np.uint64(56)).astype(np.int64), minlength=b.n)
    # Words inside any five-word window that the text holds twice or more.
    at = blocks.run_starts(b.word_offsets, 5)
    windows = blocks.chained(b.words(), 5)
    keys = blocks.keyed(b.text_of_words()[at], windows[at])
    in_order = np.sort(keys)
    twice = np.unique(in_order[1:][in_order[1:] == in_order[:-1]])
    covered = np.zeros(len(b.word_starts) + 6, np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
        hits = at[twice[place] == keys]
        np.add.at(covered, hits, 1)
        np.add.at(covered, hits + 5, -1)
    repeated = np.cumsum(covered)[: len(b.word_starts)] > 0
    out["n_repeat_words"] = blocks.per_text(repeated, b.word_offsets)
    return out


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [count_block(b) for b in blocks.text_blocks(batch.column("text"))]
        columns = [batch.column(i) for i in range(3)]
        for name in COUNTS:
            values = np.concatenate([p[name] for p in parts]) if parts else np.zeros(0)
            columns.append(pa.array(values.astype(np.int64)))
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang", "source", *COUNTS])


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts of words, characters, symbols and repetition for every whole text."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                       F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    kinds = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_count_batches, kinds)


def with_statistics(counts: DataFrame) -> DataFrame:
    """Add the base rule and the transformed statistics the estimate works on."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counts.withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "x_length": F.log(words.cast("double")),
        "x_word": F.log(chars / words),
        "x_symbols": F.log1p(100.0 * F.col("n_symbols") / chars),
        "x_lines": F.log1p(F.col("n_dup_lines").cast("double")),
        "x_repeats": F.asin(F.sqrt(F.least(F.lit(1.0), F.col("n_repeat_words") / words))),
        "x_marks": F.log1p(10.0 * (F.col("n_upper") + F.col("n_punctuation")) / chars),
    })


def _moment_columns() -> list:
    out = [F.count(F.lit(1)).alias("n")]
    out += [F.sum(x).alias(f"s_{x}") for x in STATISTICS]
    out += [F.sum(F.col(x) * F.col(y)).alias(f"p_{x}_{y}") for i, x in enumerate(STATISTICS) for y in STATISTICS[i:]]
    return out


def _estimates(frames):
    """Turn each group's sums into its centre and the inverse of its covariance."""
    floor = np.diag([LEAST_SPREAD[x] ** 2 for x in STATISTICS])
    for frame in frames:
        centres, inverses = [], []
        for row in frame.to_dict("records"):
            n = max(1, row["n"])
            centre = np.array([row[f"s_{x}"] for x in STATISTICS]) / n
            spread = np.zeros((len(STATISTICS), len(STATISTICS)))
            for i, x in enumerate(STATISTICS):
                for j, y in enumerate(STATISTICS[i:], i):
                    spread[i, j] = spread[j, i] = row[f"p_{x}_{y}"] / n - centre[i] * centre[j]
            # The closest half of normal data understates its spread about 1.9
            # times in six dimensions; the floor keeps constant statistics invertible.
            centres.append(centre.tolist())
            inverses.append(np.linalg.inv(1.9 * spread + floor).ravel().tolist())
        yield frame[["group"]].assign(centre=centres, inverse=inverses)


def _distance(centre: str, inverse: str):
    """Squared Mahalanobis distance of the row's statistics, as one expression."""
    off = [F.col(x) - F.col(centre)[i] for i, x in enumerate(STATISTICS)]
    total = F.lit(0.0)
    for i in range(len(off)):
        for j in range(i, len(off)):
            total = total + off[i] * off[j] * F.col(inverse)[i * len(off) + j] * (1 if i == j else 2)
    return total


def robust_distances(rows: DataFrame) -> DataFrame:
    """Add ``distance`` from the minimum-covariance-determinant fit of each group.

    ``rows`` needs lang, source and the statistics. The first half of each group
    is the one nearest to its medians; every concentration step refits centre
    and covariance on the half nearest to the last fit, which never raises the
    determinant. ``distance`` is null where there are too few rows to judge.
    """
    own = F.to_json(F.struct(F.coalesce("lang", F.lit("")).alias("l"), F.coalesce("source", F.lit("")).alias("s"),
                             F.isnull("lang").alias("nl"), F.isnull("source").alias("ns")))
    rows = rows.withColumn("own_group", own)
    sizes = rows.groupBy("own_group").agg(F.count_if(~F.col("base_failed")).alias("rows"))
    groups = sizes.select("own_group", F.when(F.col("rows") >= MIN_GROUP, F.col("own_group")).otherwise("").alias("group"))
    rows = rows.join(groups, "own_group").drop("own_group")
    judged = rows.where(~F.col("base_failed"))
    medians = judged.groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), *[F.percentile_approx(x, 0.5, 1000).alias(f"m_{x}") for x in STATISTICS])
    near = sum((F.pow((F.col(x) - F.col(f"m_{x}")) / LEAST_SPREAD[x], 2) for x in STATISTICS), F.lit(0.0))
    scored = judged.join(medians.where(F.col("n") >= MIN_GROUP), "group").withColumn("distance", near)
    estimate = None
    for _ in range(CONCENTRATION_STEPS):
        half = scored.groupBy("group").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        inner = scored.join(half, "group").where(F.col("distance") <= F.col("half"))
        sums = inner.groupBy("group").agg(*_moment_columns())
        estimate = written(sums.mapInPandas(_estimates, "group string, centre array<double>, inverse array<double>"),
                           "quality_estimates")
        scored = judged.join(estimate, "group").withColumn("distance", _distance("centre", "inverse"))
    return rows.join(estimate, "group", "left").withColumn("distance", _distance("centre", "inverse")).drop("centre", "inverse")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, its distance and whether it is kept."""
    judged = robust_distances(with_statistics(written(text_counts(docs), "quality_counts")))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", kept.alias("kept"), "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    return quality_verdicts(documents(spark, data_dir))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject."""
    return rows_without(docs, quality_verdicts(docs).where(~F.col("kept")))
