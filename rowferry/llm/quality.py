"""Judge texts by simple statistics and by how far these lie from those of their peers.

Only built-in functions are used. `text_statistics` is a projection; store its result before giving
it to `judge_quality`, which reads it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.frames import (
    WHITE_SPACE,
    left_join_results,
    let,
    temp_column_name,
    materialize,
    text_or_empty,
    with_struct_fields,
    words,
)
from rowferry.llm.mcd import chi_square_quantile, robust_estimates, squared_mahalanobis
from rowferry.session import workspace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each statistic that is judged as a share, what it is a share of, and the least spread that its
# transformed value is taken to have. Most texts have no symbol and no repetition at all, so without
# that the first would make an outlier. One repeated line already moves the last two far.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_non_letters", "word_chars", 0.06),
    ("n_capitals", "word_chars", 0.06),
    ("n_repeat_words", "n_words", 0.15),
    ("n_dup_lines", "n_lines", 0.15),
)
_WORD_LENGTH_SPREAD = 0.08
# The columns that a document's peers share with it, from the closest peers to the widest.
_PEER_GROUP_KEYS = (("lang", "source"), ("lang",), ())


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts over the whole `text`, all 0 for a null one. Words end at ASCII white space.

    n_words, word_chars    the words, and the code points in them
    n_symbols              the characters # * $ % & | < >
    n_non_letters          the code points in words that are neither letters nor marks
    n_capitals             the upper-case letters
    n_lines, n_dup_lines   the lines that hold a word, and those equal to an earlier one
    n_repeat_words         the words within three consecutive words that occur more than once
    """
    text = text_or_empty()

    def count_of(characters: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))

    def counts(split: Column) -> Column:
        found, lines = split["words"], split["lines"]
        figures = {
            "n_words": F.size(found),
            "word_chars": F.length(F.array_join(found, "")),
            "n_symbols": count_of("#*$%&|<>"),
            "n_non_letters": count_of(rf"^\p{{L}}\p{{M}}{WHITE_SPACE}"),
            "n_capitals": count_of(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(found),
        }
        return F.struct(
            *(figure.cast("long").alias(name) for name, figure in figures.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    split = F.struct(words(text).alias("words"), lines.alias("lines"))
    return with_struct_fields(docs, let(split, counts))


def evaluate_quality(
    measured: DataFrame,
    confidence: float = 0.999999,
    support: float = 0.7,
    min_peers: int = 100,
    max_steps: int = 10,
) -> DataFrame:
    """Add `base_failed`, `distance` and `kept` to rows with `text_statistics`, `lang` and `source`.

    A text fails the base rules with fewer than `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` of
    them repeated. Any other has a vector: the logarithm of its mean word length and the arcsine
    roots of five shares, which makes them nearly normal. `distance` is its Mahalanobis distance
    from the minimum-covariance-determinant estimate of its peers (see `robust_estimates` for
    `support` and `max_steps`), and it is kept within the `confidence` quantile of that.

    Peers are all such texts of the same language and source; null is a value like any other. If
    they are fewer than `min_peers`, the language's serve, and then the corpus's. If those are too
    few as well, or the base rules failed, `distance` is null and the base rules decide alone.
    """
    if not (0.5 <= support <= 1 and max_steps >= 2):
        raise ValueError("support must be from 0.5 to 1 and max_steps at least 2")
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    shares = (
        F.asin(F.sqrt(F.try_divide(part, whole))) / unit
        for part, whole, unit in _RATIO_FEATURES
    )
    word_length = F.log(F.try_divide("word_chars", n_words)) / _WORD_LENGTH_SPREAD
    vector = F.when(~failed, F.array(word_length, *shares))
    size = 1 + len(_RATIO_FEATURES)
    groups = [
        F.xxhash64(F.to_json(F.struct(F.lit(len(names)), *names)))
        for names in _PEER_GROUP_KEYS
    ]

    with workspace(measured.sparkSession) as work:
        points = measured.filter(~failed).select(
            F.array(*groups).alias("groups"), vector.alias("x")
        )
        points = materialize(points, work).select(
            F.explode("groups").alias("group"), "x"
        )
        estimates = robust_estimates(points, size, support, 1.0, max_steps, work)
        estimates = materialize(estimates.filter(F.col("estimate.n_rows") >= min_peers))

    judged, x, *found = measured, *(temp_column_name() for _ in range(1 + len(groups)))
    for name, group in zip(found, groups):
        judged = left_join_results(
            judged, estimates.toDF("group", name), {"group": group}
        )
    judged = judged.withColumns({x: vector, found[0]: F.coalesce(*found)})
    distance = F.sqrt(F.abs(squared_mahalanobis(x, found[0], size)))
    judged = judged.withColumns({"base_failed": failed, "distance": distance}).drop(
        x, *found
    )
    is_outlier = F.col("distance") ** 2 > chi_square_quantile(confidence, size)
    return judged.withColumn(
        "kept", ~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))
    )


def _count_repeated_words(found: Column) -> Column:
    """Sorting puts equal three-word windows side by side; their words then count once each.

    Numbers sort far faster than texts, so only windows with a twin by hash are compared as texts.
    """

    def three(at: Column) -> list[Column]:
        return [found[at], found[at + 1], found[at + 2]]

    def hashed(at: Column) -> Column:
        return F.shiftleft(F.xxhash64(*three(at)), 32).bitwiseOR(at)

    def spelled(packed: Column) -> Column:
        at = packed.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(F.concat_ws(" ", *three(at)).alias("text"), at.alias("at"))

    windows = F.transform(F.sequence(F.lit(0), F.size(found) - 3), hashed)
    suspects = _filter_duplicates_by_key(
        windows, lambda packed: F.shiftright(packed, 32)
    )
    starts = _filter_duplicates_by_key(
        F.transform(suspects, spelled), lambda window: window["text"]
    )["at"]
    covered = F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
    return F.when(F.size(found) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Those of some values, which sort by their `key` first, that share it with another."""

    def twins(ordered: Column) -> Column:
        def has_twin(own: Column, at: Column) -> Column:
            before, after = (
                key(F.get(ordered, at + step)) == key(own) for step in (-1, 1)
            )
            return before | after

        return F.filter(ordered, has_twin)

    return let(F.sort_array(values), twins)
