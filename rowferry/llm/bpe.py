"""Encode texts to byte-pair token ids and back, exactly as a `tokenizers` file prescribes.

A sequence of tokens is the byte-pair encoding of its text exactly when every adjacent pair is the
encoding of its own text. So the longest matching tokens are proposed for all words at once, all
adjacent pairs are tested at once, and only the words with a failing pair are merged step by step.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    portions,
    unpack_binary,
)
from rowferry.llm.frames import text_or_empty, with_computed_columns
from rowferry.llm.merges import Merges, build_merge_tables
from rowferry.llm.splitting import WordSplitter

_WORK_BYTES = 4 * 1024**2
_WORD_BATCH_SIZE = 16_384
_UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


class BytePairCodec:
    """A byte-level BPE tokenizer, with or without end-of-word marks, from its JSON file.

    No special tokens are added and nothing is truncated or padded; a special token that stands in
    a text gets its id. A file that needs other features is refused.
    """

    def __init__(self, path: str | Path):
        description = json.loads(Path(path).read_text(encoding="utf-8"))
        model = description["model"]
        added = description["added_tokens"]
        problems = [name for name in _UNSUPPORTED_OPTIONS if model.get(name)]
        flags = ["single_word", "lstrip", "rstrip"]
        flags += ["normalized"] if description["normalizer"] else []
        problems += [flag for flag in flags if any(token[flag] for token in added)]
        if model.get("type", "BPE") != "BPE" or problems:
            raise ValueError(
                f"not a plain BPE tokenizer: {', '.join(problems) or model['type']}"
            )
        specials = {token["content"]: token["id"] for token in added}
        names = {number: token for token, number in (model["vocab"] | specials).items()}
        no_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        steps = json.dumps(description | no_model)
        word_end = model.get("end_of_word_suffix") or ""
        splitter = WordSplitter(steps, list(specials))
        splitter.check()
        vocabulary = model["vocab"] | {
            stand_in + end: specials[token]
            for token, stand_in in splitter.stand_ins.items()
            for end in ("", word_end)
        }
        self._parts = {
            "steps": steps,
            "specials": list(specials),
            "tokens": pa.array(names.get(number) for number in range(max(names) + 1)),
            "tables": build_merge_tables(vocabulary, model["merges"], word_end),
        }

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add `ids`, the tokens of the whole `text`. A null or empty text has none."""

        def step(coder: _TaskTokenizer, texts: pa.Array) -> Iterator[dict]:
            return ({"ids": ids} for ids in coder.encode(texts))

        return self._apply(docs, _valid_utf8_text(), "ids array<int>", step)

    def decode(self, docs: DataFrame) -> DataFrame:
        """Add `decoded`, the text of `ids`. Null and unknown ids are skipped; no ids give ''."""

        def step(coder: _TaskTokenizer, ids: pa.Array) -> Iterator[dict]:
            yield {"decoded": coder.decode(ids)}

        return self._apply(
            docs, F.coalesce(F.col("ids"), F.array()), "decoded string", step
        )

    def encode_and_decode(self, docs: DataFrame) -> DataFrame:
        """`decode(encode(docs))` in one pass."""

        def step(coder: _TaskTokenizer, texts: pa.Array) -> Iterator[dict]:
            return (
                {"ids": ids, "decoded": coder.decode(ids)}
                for ids in coder.encode(texts)
            )

        return self._apply(
            docs, _valid_utf8_text(), "ids array<int>, decoded string", step
        )

    def _apply(
        self, docs: DataFrame, value: Column, schema: str, step: Callable
    ) -> DataFrame:
        parts = docs.sparkSession.sparkContext.broadcast(self._parts)

        def compute(batches: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
            coder = _TaskTokenizer(**parts.value)
            return (
                pa.record_batch(columns)
                for batch in batches
                for columns in step(coder, batch)
            )

        return with_computed_columns(docs, value, compute, schema)


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


class _TaskTokenizer:
    """One task's tokenizer."""

    def __init__(self, steps: str, specials: list[str], tokens: pa.Array, tables: dict):
        self._splitter = WordSplitter(steps, specials)
        self._merges = Merges(**tables)
        self._tokens = tokens
        self._decoder = tokenizers.Tokenizer.from_str(steps).decoder

    def encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """The lists of ids of consecutive portions of the texts. Equal pieces are encoded once."""
        for rows in portions(texts, _WORK_BYTES):
            pieces, firsts = self._splitter.pieces(texts[rows])
            coded = pieces.dictionary_encode()
            starts = range(0, len(coded.dictionary) or 1, _WORD_BATCH_SIZE)
            packed = [
                self._ids(coded.dictionary.slice(at, _WORD_BATCH_SIZE)) for at in starts
            ]
            ids, bounds = unpack_binary(
                pa.concat_arrays(packed).take(coded.indices), np.int32
            )
            yield to_list_array(ids, np.diff(bounds[firsts]))

    def decode(self, ids: pa.Array) -> pa.Array:
        numbers = ids.flatten().fill_null(-1).to_numpy()
        row = ids.value_parent_indices().to_numpy()
        unknown = (numbers < 0) | (numbers >= len(self._tokens))
        tokens = self._tokens.take(pa.array(numbers, mask=unknown))
        known = tokens.is_valid().to_numpy(zero_copy_only=False)
        lists = to_list_array(
            tokens.drop_null(), np.bincount(row[known], minlength=len(ids))
        )
        if self._decoder is None:
            return pc.binary_join(lists, " ")
        return pa.array(
            (self._decoder.decode(text.as_py()) for text in lists), pa.string()
        )

    def _ids(self, pieces: pa.Array) -> pa.Array:
        found = self._splitter.words(pieces)
        ids, n_ids = self._merges.encode(list(chain.from_iterable(found)))
        return pack_binary(
            ids,
            lengths_to_offsets(n_ids)[
                lengths_to_offsets(np.fromiter(map(len, found), int))
            ],
        )
