from __future__ import annotations

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    collect_and_check_passthrough,
    make_documents_df,
    generate_text,
)
from tidegate.execution import create_local_df
from tidegate.llm.bpe import BpeCodec, decode, encode
from tidegate.llm.queries import token_digests
from tidegate.llm.tables import WORD_TOKENIZER, read_corpus_table, get_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"

EDGE_CASE_TEXTS = [
    "",
    " \t\n",
    "It's THEY'LL ''s 'tis 3.14 x²½ İstanbul ΟΔΟΣ é a ́b ǅ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "a\x00b\x1cc\x85d\xa0e f​g　h\x0bi 漢字😀\U000e0001",
    " ".join(f"{chr(code)} A{chr(code)}b" for code in range(0x2100)),
    " ".join("ab" * n + "a" * n for n in range(1, 140)),
    "a" * 30_001 + " " + "".join(random.Random(0).choices("ether", k=20_000)),
]


@cache
def both(name):
    path = get_tokenizer_path(name)
    return BpeCodec(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def assert_matches_reference_tokenizer(name, texts):
    codec, reference = both(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(["cut off", *texts]).slice(1))
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_texts_match_reference_tokenizer(name):
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS)
    assert_matches_reference_tokenizer(name, [""])


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from("the 's")), min_size=1
    )
)
def test_arbitrary_texts_match_reference_tokenizer(texts):
    assert_matches_reference_tokenizer(WORD_TOKENIZER, texts)


def test_byte_level_round_trip_is_lossless(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, None, generate_text(1, 300_000)]),
        (None, "no id"),
        (None, "no id"),
    ]
    path = get_tokenizer_path(BYTE_TOKENIZER)
    keep_cols = ["text", *CONFLICTING_COLUMNS]
    actual = collect_and_check_passthrough(
        decode(
            encode(make_documents_df(spark, rows), path, keep=keep_cols),
            path,
            keep=keep_cols,
        )
    )
    assert len(actual) == len(rows) and all(
        row.decoded == (row.text or "") for row in actual
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    df = create_local_df(
        spark,
        [(0, None), (1, [320, None, -1, 10**6, 320])],
        "doc_id int, ids array<int>",
    )
    assert sorted(decode(df, get_tokenizer_path()).collect()) == [
        (0, ""),
        (1, "a</w> a</w>"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        encode(
            make_documents_df(spark, []), get_tokenizer_path(), with_decoded=True
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(Path(get_tokenizer_path()).read_text("utf-8")) | {
        "decoder": {"type": "Fuse"}
    }
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        encode(make_documents_df(spark, []), str(tmp_path / "other.json"))


def test_sample_corpus_digests_match_reference_tokenizer(spark, data_dir):
    _, reference = both(WORD_TOKENIZER)
    expected = []
    for doc in read_corpus_table(spark, data_dir, "documents").collect():
        ids = reference.encode(doc.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(token_digests(spark, data_dir).collect()) == sorted(expected)
