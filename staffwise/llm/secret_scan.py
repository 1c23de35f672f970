"""Secret scans with corpus-wide ownership frequency.

Patterns find candidate credentials in every text. Their hashes are then counted
over the corpus by distinct owners (the ``source`` column): a value that many
owners use in texts of their own is an example from some manual, any other looks
live, however often its owner repeats it. Copies of one text count as one owner's.
Broad candidates, long tokens that mix digits and letters of both cases, count as
secrets only if they look live.

Everything is SQL expressions and aggregations; only hashes of values are ever
stored. Distinct owners are counted in steps, so an example that a third of
all documents repeat is reduced before it is shuffled.

Defined results: null and empty texts have no spans; a null source is an owner of
its own; repeated rows count as one document and get the same spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.frames import documents, written

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the value, least length of that group.
KINDS = [
    ("assign", ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
    ("mixed", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}", 0, 24),
]
#: Quick tests that no text with a span of the kind fails.
HINTS = {
    "assign": r"(?i:passw|secret|token|api_?key)",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
    "mixed": r"[A-Za-z0-9_-]{24}",
}
#: The base kinds always stay; the rest must look live.
BASE = 3
#: Owners from which on a value is an example; with fewer it looks live.
EXAMPLE_OWNERS = 3
SPAN = "struct<first:int,kind:int,last:int,value:bigint>"
#: Matches are gone through in groups of this size, so that lists being built stay short.
GROUP = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _in_groups(items: Column, empty: Column, go_through: Callable[[Column, Column, Column], Column]) -> Column:
    """Lists built from ``items`` in order, with a position carried along.

    ``go_through(at, group, start)`` aggregates one group from ``start``, a struct of the
    position ``at`` and an ``empty`` list ``out``. Appending to a list copies it; with a
    list per group and one of groups, the time grows with the number of items and not
    with its square. Gives a struct of the last position and the lists of all groups.
    """
    groups = _once(items, lambda every: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(every) - 1, F.lit(0)), F.lit(GROUP)), lambda first: F.slice(every, first + 1, GROUP)))

    def one_group(state: Column, group: Column) -> Column:
        done = go_through(state["at"], group, F.struct(state["at"].alias("at"), empty.alias("out")))
        return F.aggregate(F.array(done), state, lambda s, d: F.struct(d["at"].alias("at"), F.concat(s["out"], F.array(d["out"])).alias("out")))

    return F.aggregate(groups, F.struct(F.lit(0).alias("at"), F.slice(F.array(empty), 1, 0).alias("out")), one_group)


def _spans(text: Column, rank: int) -> Column:
    """Spans of one kind, in order, as structs of start, kind, end and value hash.

    ``split`` gives the pieces between matches, so that adding up lengths gives
    positions in characters.
    """
    kind, pattern, group, least = KINDS[rank]
    found = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    none = F.array().cast(f"array<{SPAN}>")

    def step(state: Column, match: Column) -> Column:
        first = state["at"] + match["gap"]
        last = first + F.coalesce(F.length(match["whole"]), F.lit(0))
        good = F.length(match["value"]) >= least
        if kind == "mixed":
            good = good & match["value"].rlike("[0-9]") & match["value"].rlike("[a-z]") & match["value"].rlike("[A-Z]")
        span = F.struct(first.alias("first"), F.lit(rank).alias("kind"), last.alias("last"), F.xxhash64(match["value"]).alias("value"))
        return F.struct(last.alias("at"), F.when(good, F.concat(state["out"], F.array(span))).otherwise(state["out"]).alias("out"))

    spans = F.flatten(_in_groups(found, none, lambda at, group, start: F.aggregate(group, start, step))["out"])
    return F.when(text.rlike(HINTS[kind]), spans).otherwise(none)


def scan_texts(docs: DataFrame) -> DataFrame:
    """All candidates of every text: doc_id, a hash of the text, owner and spans by position."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       F.col("source").cast("string").alias("owner"), text.alias("text"))
    found = F.concat(*[_spans(F.col("text"), rank) for rank in range(len(KINDS))])
    return rows.select("doc_id", "text_hash", "owner", found.alias("spans"))


def value_owners(found: DataFrame) -> DataFrame:
    """Per value hash, the number of distinct owners; a text that several have is the first one's."""
    held = found.select("text_hash", "owner", F.explode("spans.value").alias("value"))
    by_text = held.groupBy("value", "text_hash").agg(F.min("owner").alias("owner"))
    return by_text.select("value", "owner").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("owners"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: its base spans, all spans, and those that look live.

    Each span is a struct of start, kind, end (exclusive) and value hash.
    """
    found = written(scan_texts(docs), "secret_spans")
    live = value_owners(found).where(F.col("owners") < EXAMPLE_OWNERS)
    held = found.where(F.size("spans") > 0).select("doc_id", "text_hash", F.explode("spans").alias("span"))
    held = held.join(live.select("value"), held["span.value"] == live["value"])
    live_spans = held.groupBy(F.col("doc_id").alias("live_id"), F.col("text_hash").alias("live_hash")).agg(
        F.array_sort(F.collect_set("span")).alias("live"))
    same = F.col("doc_id").eqNullSafe(F.col("live_id")) & (F.col("text_hash") == F.col("live_hash"))
    none = F.array().cast(f"array<{SPAN}>")
    rows = found.join(live_spans, same, "left").select(
        "doc_id", "text_hash", F.array_sort(F.filter("spans", lambda s: s["kind"] < BASE)).alias("base"),
        F.coalesce("live", none).alias("live"))
    added = F.filter("live", lambda s: s["kind"] >= BASE)
    return rows.withColumn("spans", F.array_sort(F.concat("base", added)))


def _written_out(spans: str) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(kind) for kind, *_ in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["first"], s["last"])), ",")


def _count(rank: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == rank)).cast("long")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document, with how many of them look live."""
    return find_secrets(documents(spark, data_dir)).select(
        "doc_id", *[_count(rank).alias(f"n_{KINDS[rank][0]}") for rank in range(BASE)], F.sha2(_written_out("base"), 256).alias("base_sha256"), _written_out("spans").alias("spans"),
        F.size("live").cast("long").alias("n_live"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mask``; examples stay."""
    live = find_secrets(docs).where(F.size("live") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("live").alias("_live")).distinct()
    same = docs["doc_id"].cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("_hash"))
    joined = docs.join(live, same, "left")
    text = docs["text"]

    def go_through(at: Column, group: Column, start: Column) -> Column:
        # Only the group's own part of the text is searched for its pieces.
        end = F.array_max(F.transform(group, lambda span: span["last"]))
        part = F.substring(text, at + 1, F.greatest(F.lit(0), end - at))

        def step(part: Column, state: Column, span: Column) -> Column:
            before = F.substring(part, state["at"] - at + 1, F.greatest(F.lit(0), span["first"] - state["at"]))
            put = F.when(span["first"] >= state["at"], F.concat(state["out"], F.array(before, F.lit(mask)))).otherwise(state["out"])
            return F.struct(F.greatest(state["at"], span["last"]).alias("at"), put.alias("out"))

        return _once(part, lambda part: F.aggregate(group, start, lambda state, span: step(part, state, span)))

    pieces = _in_groups(F.col("_live"), F.array().cast("array<string>"), go_through)
    masked = _once(pieces, lambda done: F.concat(
        F.array_join(F.flatten(done["out"]), ""), F.substring(text, done["at"] + 1, F.length(text))))
    text = F.when(F.col("_live").isNull(), docs["text"]).otherwise(masked)
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
