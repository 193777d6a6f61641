"""Sample a corpus to match target token distributions across several attributes at once.

Iterative proportional fitting (raking) assigns a factor to each value of each attribute (source,
language, topic). A document's sampling rate is the product of its values' factors. Each attribute's
factors are rescaled in turn to match its targets until the rates converge.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.frames import left_join_results, let, text_or_empty, words

MAX_CELLS = 1_000_000

_KEYWORD_LENGTH = 7
_MAX_SWEEPS = 2000
_TOLERANCE = 1e-9
_BISECTIONS = 100


@dataclass(frozen=True)
class Tempered:
    """Target shares proportional to observed shares raised to `power` (1: as is, 0: uniform)."""

    power: float


class Marginal(NamedTuple):
    """Observed, target and expected token counts for one attribute value."""

    observed: float
    target: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Sampling rates for each combination of attribute values, and the resulting marginals."""

    rates: DataFrame
    marginals: Mapping[str, Mapping[Hashable, Marginal]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        token_count: Column,
        targets: Mapping[str, Mapping[Hashable, float] | Tempered],
        budget: float,
        max_rate: float = 1.0,
        max_cells: int = MAX_CELLS,
    ) -> Mixture:
        """Fit sampling rates by raking `token_count` totals to the per-column weights in `targets`.

        The target sample size is `budget` times the corpus's token count. Rates are capped at
        `max_rate`, so a cap of 1 prevents upsampling. A value with too few tokens for its share is
        sampled at the cap, and the shortfall is redistributed to the other values. If the targets
        conflict, `marginals` shows the deviation from each.

        Null is treated as a regular value, and a value without a weight gets no tokens. Null or
        negative token counts are treated as 0. Only per-combination totals are collected to the
        driver, and more than `max_cells` combinations raise a ValueError.
        """
        if not targets or not 0 < budget <= max_rate:
            raise ValueError(
                "name at least one attribute, and a budget above 0 and up to max_rate"
            )
        cells = (
            docs.groupBy(F.struct(*targets).alias("values"))
            .agg(
                F.sum(F.greatest(token_count, F.lit(0))).cast("double").alias("tokens")
            )
            .select("values", "tokens", _cell_key(F.col("values")).alias("cell"))
            .limit(max_cells + 1)
            .toArrow()
            .sort_by("cell")
        )
        if len(cells) > max_cells:
            raise ValueError(f"the attributes have more than {max_cells} combinations")
        sizes = cells["tokens"].to_numpy()
        columns = cells["values"].combine_chunks().flatten()
        margins = [
            _Margin(values, sizes, target, budget, max_rate)
            for values, target in zip(columns, targets.values())
        ]
        rates = _rake(sizes, margins, budget, max_rate)
        rate_table = pa.table({"cell": cells["cell"], "rate": rates})
        marginals = {
            name: margin.report(sizes * rates) for name, margin in zip(targets, margins)
        }
        return cls(docs.sparkSession.createDataFrame(rate_table), marginals)

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `rate`, the expected number of copies, and `n_copies`, the number sampled.

        Sampling uses a hash of `seed` and `doc_id`, so task retries and duplicate rows get the same
        result. Combinations not seen during fitting have rate 0.
        """
        rated_df = left_join_results(
            docs, self.rates, {"cell": _cell_key(F.struct(*self.marginals))}
        )
        rate = F.coalesce(F.col("rate"), F.lit(0.0))
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2**53
        )
        return rated_df.withColumns(
            {"rate": rate, "n_copies": F.ceil(rate - uniform_draw)}
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row of `docs` unchanged, repeated `n_copies` times as computed by `draw`."""
        packed_df = docs.select("doc_id", *self.marginals, F.struct("*").alias("_row"))
        copies = F.array_repeat("_row", F.col("n_copies").cast("int"))
        return self.draw(packed_df, seed).select(F.inline(copies))


def word_count() -> Column:
    """Count the words in `text`, as a proxy for tokens before a tokenizer is chosen."""
    return F.size(words(text_or_empty())).cast("long")


def keyword_topic(n_topics: int) -> Column:
    """Derive a topic ID for unlabeled corpora: the most common hash bucket of a text's long words.

    Texts with the same frequent keywords get the same topic. Ties, and texts without a long word,
    resolve to the lowest ID.
    """
    tokens = words(text_or_empty())
    keywords = F.filter(tokens, lambda word: F.octet_length(word) >= _KEYWORD_LENGTH)
    keyword_buckets = F.transform(
        keywords, lambda word: F.pmod(F.hash(word), F.lit(n_topics))
    )

    def count_mismatches(buckets: Column) -> Column:
        return F.array(
            *(F.size(F.array_remove(buckets, topic)) for topic in range(n_topics))
        )

    mismatches = let(keyword_buckets, count_mismatches)
    best_position = let(
        mismatches, lambda counts: F.array_position(counts, F.array_min(counts))
    )
    return (best_position - 1).cast("int")


def _cell_key(values: Column) -> Column:
    return F.to_json(values)


class _Margin:
    """One attribute's cell-to-value index and target token count per value."""

    def __init__(
        self,
        values: pa.Array,
        sizes: np.ndarray,
        target: Mapping[Hashable, float] | Tempered,
        budget: float,
        max_rate: float,
    ):
        encoded = values.dictionary_encode(null_encoding="encode")
        self._values = encoded.dictionary.to_pylist()
        self.index = encoded.indices.to_numpy()
        self._observed = self.totals(sizes)
        if isinstance(target, Tempered):
            weights = np.maximum(self._observed, 1) ** target.power
        else:
            weights = np.array([target.get(value, 0) for value in self._values], float)
        if not (np.isfinite(weights) & (weights >= 0)).all():
            raise ValueError("target weights must be finite and not negative")
        available = max_rate * self._observed
        token_budget = budget * sizes.sum()
        low = 0.0
        high = (available[weights > 0] / weights[weights > 0]).max(initial=0)
        for _ in range(_BISECTIONS):
            scale = (low + high) / 2
            is_under_budget = (
                np.minimum(scale * weights, available).sum() < token_budget
            )
            low, high = (scale, high) if is_under_budget else (low, scale)
        self.targets = np.minimum(high * weights, available)

    def totals(self, cell_tokens: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, cell_tokens, len(self._values))

    def report(self, cell_tokens: np.ndarray) -> dict[Hashable, Marginal]:
        rows = np.column_stack(
            [self._observed, self.targets, self.totals(cell_tokens)]
        ).tolist()
        return {value: Marginal(*row) for value, row in zip(self._values, rows)}


def _rake(
    sizes: np.ndarray, margins: list[_Margin], budget: float, max_rate: float
) -> np.ndarray:
    """Compute each cell's sampling rate as the product of its factors, capped at `max_rate`."""
    raw_rates = np.full(len(sizes), float(budget))
    for _ in range(_MAX_SWEEPS):
        previous_rates = np.minimum(raw_rates, max_rate)
        for margin in margins:
            totals = margin.totals(sizes * np.minimum(raw_rates, max_rate))
            factors = margin.targets / np.where(totals > 0, totals, 1)
            raw_rates = np.minimum(
                raw_rates * factors[margin.index], max_rate / _TOLERANCE
            )
        if (
            np.abs(np.minimum(raw_rates, max_rate) - previous_rates).max(initial=0)
            <= _TOLERANCE
        ):
            break
    return np.minimum(raw_rates, max_rate)
