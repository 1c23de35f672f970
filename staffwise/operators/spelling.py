"""Finding the spelling somebody meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """All texts that leave out one character of ``text``."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                       lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of all texts that leave out one or two of its characters."""
    one = _without_one(text)
    every = F.concat(F.array(text), one, F.flatten(F.transform(one, _without_one)))
    return F.array_distinct(F.transform(every, lambda form: F.xxhash64(form)))


def closest_spellings(texts: DataFrame, known: DataFrame, text: str, spelling: str) -> DataFrame:
    """For each ``text`` the ``spelling`` that one or two edits turn it into.

    An edit inserts, deletes or replaces one character. The fewest edits win, then the
    smallest spelling. Two texts within two edits become equal when up to two characters
    are left out of each, so they meet in an equi-join on such shortened forms and no
    text is compared with every spelling. Texts too long for any spelling are set aside
    first, which bounds the number of forms. Texts without such a spelling have no row.
    """
    longest = known.agg(F.max(F.length(spelling)).alias("_longest"))
    near = texts.select(text).distinct().join(longest, F.length(text) <= F.col("_longest") + 2).select(
        text, F.explode(shortened(F.col(text))).alias("_form"))
    forms = known.select(spelling).distinct().select(spelling, F.explode(shortened(F.col(spelling))).alias("_form"))
    pairs = near.join(forms, "_form").select(text, spelling).distinct()
    edits = pairs.withColumn("edits", F.levenshtein(text, spelling)).where("edits <= 2")
    return edits.groupBy(text).agg(F.min(F.struct("edits", spelling)).alias("_best")).select(text, f"_best.{spelling}", "_best.edits")
