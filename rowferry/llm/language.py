"""Identify the languages of potentially multilingual documents.

Each word is assumed to come from one language, with a likelihood computed from its byte n-grams.
Expectation-maximisation (EM) estimates the language proportions, and a language is added to the
document's set only if it raises the log-likelihood by more than a penalty. Based on Lui, Lau and
Baldwin, "Automatic detection and language identification of multilingual documents" (2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    to_list_array,
    sliding_uint64_windows,
    flatten_bytes,
    lengths_to_offsets,
    portions,
    split_words,
    expand_ranges,
)
from rowferry.llm.frames import text_or_empty, with_computed_columns

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3, 4)
_SLOT_BITS = 18
# Interpolation weight of the background n-gram distribution shared by all languages.
_SMOOTHING = 0.01
# Floor on a word's likelihood ratio between languages, since it may be a name or a loanword.
_FOREIGN_WORD_PROB = 1e-3
_EM_STEPS = 12
# Chunk size budget, measured in text bytes times number of languages.
_WORK_SIZE = 8 * 1024**2

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of n-gram hash slots."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
        """Fit on the n-gram counts of `text` per `lang`, ignoring rows that lack either.

        The model takes 1 MiB per language, so more than `max_languages` raises `ValueError`.
        """
        labelled = docs.select(F.make_valid_utf8("text").alias("text"), "lang").dropna()
        labels = labelled.select("lang").distinct().limit(max_languages + 1).collect()
        if len(labels) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        names = sorted(label.lang for label in labels)
        totals = (
            labelled.mapInArrow(
                partial(_count_ngrams, names=names), "cell long, count double"
            )
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(names), 1 << _SLOT_BITS), np.float32)
        counts.put(*(column.to_numpy() for column in totals.columns))
        has_ngrams = counts.any(axis=1)
        probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
        background = (probs.sum(axis=0) + 1 / probs.shape[1]) / (len(probs) + 1)
        smoothed = (1 - _SMOOTHING) * probs + _SMOOTHING * background
        return cls(
            tuple(name for name, seen in zip(names, has_ngrams) if seen),
            np.log(smoothed),
        )

    def identify(self, docs: DataFrame, penalty: float = 3.0) -> DataFrame:
        """Add `languages`, the detected languages and their shares of the words, largest first.

        `lang_pred` is the top language. `score` is its share times the probability that the best
        single language is in the set, so it is low for mixed texts and for ambiguous short ones.
        Each extra language must raise the log-likelihood by over `penalty * log(1 + n_words)`.

        Only `text` is read. A text that is null or has no letters gets `und`, score 0 and no
        languages, as does every text if the model has no languages.
        """
        names = self.languages
        log_probs_bc = docs.sparkSession.sparkContext.broadcast(self.log_probabilities)

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
            for texts in batches:
                for chunk in portions(texts, _WORK_SIZE // max(len(names), 4)):
                    yield _predict_languages(
                        texts[chunk], names, log_probs_bc.value, penalty
                    )

        return with_computed_columns(
            docs, F.make_valid_utf8(text_or_empty()), predict_batches, _RESULT_SCHEMA
        )


def _extract_normalized_words(texts: pa.Array) -> Words:
    """Return words containing a letter, lowercased and space-padded, with non-letters as spaces."""
    words = split_words(texts)
    space = pa.scalar(" ", words.distinct.type)
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(words.distinct), space, space
    )
    cleaned = pc.replace_substring_regex(padded, r"[^\pL\pM]+", " ")
    has_letter = pc.match_substring_regex(cleaned, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.index]
    return Words(cleaned, words.index[has_letter], words.row[has_letter])


def _ngram_slots(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash slot and word index of every n-gram."""
    data, offsets = flatten_bytes(words)
    windows = sliding_uint64_windows(data)
    for order in _NGRAM_ORDERS:
        n_grams = np.maximum(np.diff(offsets) - order + 1, 0)
        grams = windows[expand_ranges(offsets[:-1], n_grams)] & np.uint64(
            256**order - 1
        )
        slots = (grams * GOLDEN_RATIO_64) >> np.uint64(64 - _SLOT_BITS)
        yield slots.view(np.int64), np.repeat(np.arange(len(words)), n_grams)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(names), 1 << _SLOT_BITS))
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in portions(texts, _WORK_SIZE // 2):
                words = _extract_normalized_words(texts[chunk])
                word_counts = np.bincount(
                    words.index, minlength=len(words.distinct)
                ).astype(float)
                for slots, word_idx in _ngram_slots(words.distinct):
                    np.add.at(
                        counts[names.index(lang.as_py())], slots, word_counts[word_idx]
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.take(cells)})


def _predict_languages(
    texts: pa.Array,
    names: tuple[str, ...],
    log_probabilities: np.ndarray,
    penalty: float,
) -> pa.RecordBatch:
    words = _extract_normalized_words(texts)
    n_words = np.bincount(words.row, minlength=len(texts))
    # Row 0 represents UNDETERMINED, which ranks first when all shares are zero.
    shares = np.zeros((1 + len(names), len(texts)))
    scores = np.zeros(len(texts))
    if names and n_words.any():
        loglik = np.zeros((len(names), len(words.distinct)))
        for slots, word_idx in _ngram_slots(words.distinct):
            for lang_idx, slot_log_probs in enumerate(log_probabilities):
                loglik[lang_idx] += np.bincount(
                    word_idx, slot_log_probs.take(slots), loglik.shape[1]
                )
        # N-grams of different orders overlap, so average over the orders to avoid overcounting.
        likelihoods = (
            np.exp((loglik - loglik.max(axis=0)) / len(_NGRAM_ORDERS))
            + _FOREIGN_WORD_PROB
        )
        has_words = n_words > 0
        mixtures = _Mixtures(
            likelihoods.astype(np.float32).take(words.index, axis=1), n_words[has_words]
        )
        shares[1:, has_words], scores[has_words] = mixtures.select(penalty)

    ranking = np.argsort(-shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, ranking, axis=1)
    labels = pa.array([UNDETERMINED, *names])
    is_detected = sorted_shares > 0
    fields = [labels.take(ranking[is_detected]), sorted_shares[is_detected]]
    entries = pa.StructArray.from_arrays(fields, ["lang", "share"])
    languages = to_list_array(entries, is_detected.sum(axis=1))
    top_language = labels.take(ranking[:, 0])
    return pa.record_batch(
        {"lang_pred": top_language, "score": scores, "languages": languages}
    )


class _Mixtures:
    """Per-document mixture models over (language, word) likelihoods, with words in document order."""

    def __init__(self, likelihoods: np.ndarray, n_words: np.ndarray):
        self._likelihoods = likelihoods
        self._n_words = n_words
        self._starts = lengths_to_offsets(n_words)[:-1]

    def select(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Select each document's languages; return (language, document) proportions and scores.

        Forward selection starts from the best single language. Others are tried in descending
        order of their weight in the full mixture, until the gain no longer exceeds the penalty.
        """
        single_loglik = self._per_document(np.log(self._likelihoods))
        shares = np.eye(len(single_loglik))[:, single_loglik.argmax(axis=0)]
        loglik = single_loglik.max(axis=0)
        likelihood_ratios = np.exp(single_loglik - loglik)
        full_shares, full_loglik = self._maximise(np.ones(single_loglik.shape, bool))
        min_gain = penalty * np.log1p(self._n_words)
        active = np.ones(len(loglik), bool)
        while (
            active := active & (full_loglik > loglik + min_gain) & ~shares.all(axis=0)
        ).any():
            lang_mask = shares[:, active] > 0
            next_lang = np.where(lang_mask, -1, full_shares[:, active]).argmax(axis=0)
            lang_mask[next_lang, np.arange(len(next_lang))] = True
            new_shares, new_loglik = self._only(active)._maximise(lang_mask)
            accepted = new_loglik > (loglik + min_gain)[active]
            active[active] = accepted
            shares[:, active], loglik[active] = (
                new_shares[:, accepted],
                new_loglik[accepted],
            )
        in_set_prob = (likelihood_ratios * (shares > 0)).sum(
            axis=0
        ) / likelihood_ratios.sum(axis=0)
        return shares, shares.max(axis=0) * in_set_prob

    def _maximise(self, lang_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the languages in `lang_mask`; return proportions and log-likelihoods."""
        shares = lang_mask / lang_mask.sum(axis=0)
        for _ in range(_EM_STEPS):
            joint = self._joint(shares)
            joint /= joint.sum(axis=0)
            shares = self._per_document(joint)
            shares /= shares.sum(axis=0)
        return shares, self._per_document(np.log(self._joint(shares).sum(axis=0)))

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        # Flush tiny shares to zero to avoid slow subnormal arithmetic.
        priors = np.where(shares < 1e-20, 0, shares).astype(np.float32)
        return np.repeat(priors, self._n_words, axis=1) * self._likelihoods

    def _per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._starts, axis=-1).astype(float)

    def _only(self, doc_mask: np.ndarray) -> _Mixtures:
        word_mask = np.repeat(doc_mask, self._n_words)
        return _Mixtures(
            self._likelihoods.compress(word_mask, axis=1), self._n_words[doc_mask]
        )
