"""Test byte-pair encoding and decoding against the `tokenizers` reference implementation."""

import hashlib
import json
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from rowferry.llm.bpe import BytePairCodec
from rowferry.llm.merges import Merges, build_merge_tables
from rowferry.llm.queries import TOKENIZER_FILE, bpe_tokens, default_codec
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import count_rows_by_value


def tokenizer_path(name=TOKENIZER_FILE):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def tokenizer_edge_cases():
    rng = random.Random(0)
    fragments = [*" \n\t\x1c\x85  　'sdAΣé́٣7.-😀"]
    fragments += [
        "  ",
        "'ll",
        "</w>",
        "<|endoftext|>",
        "<|",
        "\n",
        "ж",
        "×",
        "\u0338",
        "=",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    code_points = [
        code_point
        for code_point in range(0x20, 0x1FFFF, 23)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        " a".join(map(chr, code_points)),
        "".join(rng.choices("abcdefgh", k=30_000)),
    ]
    texts += [
        " ".join(
            f"a{chr(code_point)}B {chr(code_point)}" for code_point in range(0x600)
        )
    ]
    return [
        *EDGE_CASE_TEXTS,
        *texts,
        "<|ENDOFTEXT|><|startoftext|>x",
        generate_text(1, 20_000),
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference(spark, name):
    path = tokenizer_path(name)
    reference = Tokenizer.from_file(str(path))
    codec = BytePairCodec(path)
    docs_df = (
        create_documents_df(spark, enumerate(tokenizer_edge_cases()))
        .withColumn("ids", F.lit("clash"))
        .coalesce(2)
    )
    for row in codec.decode(codec.encode(docs_df)).collect():
        assert row.ids == reference.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == reference.decode(row.ids, skip_special_tokens=False)


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_match_reference(seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    pairs = []
    while len(pairs) < 14:
        pair = tuple(rng.choices(tokens, k=2))
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            pairs.append(pair)
    vocabulary = dict(zip(tokens, rng.sample(range(len(tokens)), len(tokens))))
    words = [
        "".join(letters) for size in range(8) for letters in product("abc", repeat=size)
    ]
    ids, lengths = Merges(**build_merge_tables(vocabulary, pairs, None)).encode(
        [*words, "a?b"]
    )
    reference = BPE(vocabulary, pairs)
    for word, actual_ids in zip([*words, "a?b"], np.split(ids, np.cumsum(lengths))):
        assert actual_ids.tolist() == [token.id for token in reference.tokenize(word)]


def test_merges_only_words_with_invalid_candidate_tokenization():
    vocabulary = {"a": 0, "b": 1, "c": 2, "bc": 3, "ab": 4}
    merges = Merges(**build_merge_tables(vocabulary, ["b c", "a b"], None))
    merge_calls = []
    merges.merge = lambda *args: merge_calls.append(args[0].tolist()) or Merges.merge(
        merges, *args
    )
    assert merges.encode(["abab", "abc", "cbc"])[0].tolist() == [4, 4, 0, 3, 2, 3]
    assert merge_calls == [[0, 1, 2]]


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -4, 10**6, 1],)], "ids array<int>"
    )
    decoded_df = default_codec().decode(ids_df.coalesce(1))
    assert [row.decoded for row in decoded_df.collect()] == ["", "", '! "']


def test_rejects_unsupported_tokenizer_features(tmp_path):
    config = json.loads(tokenizer_path().read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(tmp_path / "other.json")


def test_query_digests_match_reference(spark, sample_dir):
    reference = Tokenizer.from_file(str(tokenizer_path()))
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert count_rows_by_value(bpe_tokens(spark, sample_dir)) == count_rows_by_value(
        expected
    )
