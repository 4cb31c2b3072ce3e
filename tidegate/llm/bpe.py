"""Encode and decode text with byte-pair encoding (BPE), matching the `tokenizers` library.

Texts are pre-tokenized into pieces, and merges are applied once per distinct piece in each slice,
using the segment trees in `merge_trees`. The `tokenizer.json` file is read on the driver and then
broadcast; its size doesn't depend on the corpus.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidegate.execution import column
from tidegate.llm.batches import map_values
from tidegate.llm.frames import text_or_empty
from tidegate.llm.merge_trees import MergeTable
from tidegate.llm.words import RaggedArray, to_utf8_bytes, to_ragged_array

# Larger slices contain more repeated words, so they need fewer merges per byte.
_SLICE_BYTES = 2**21

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + n
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

# This byte never occurs in valid UTF-8, so it can mark a piece as a special token.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Latin letters and common punctuation have the same normal form, case and category in all Unicode
# versions. Such words skip the normalizer and pre-tokenizer, unless `<` may start a special token.
_PLAIN_WORD_PATTERN = re.compile("[!-;=-~\xa1-\u017f\u2010-\u2027]*")
_LOWERCASE_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PIECE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_WORD_PIECE_PRETOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PIECE_PATTERN.pattern},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning its `keep` columns, token `ids` and optionally `decoded` text.

    No tokens are added, truncated or padded, and special token strings map to their token IDs.
    Null or empty text yields no IDs. Rows are encoded independently, without a shuffle, so
    duplicate rows are preserved and an empty input produces an empty output.
    """
    get_codec = _distribute_codec(docs.sparkSession, tokenizer_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if with_decoded else [ids]

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_values(
        docs, text_or_empty(text_column), encode_batch, schema, keep, _SLICE_BYTES
    )


def decode(
    df: DataFrame,
    tokenizer_path: str,
    *,
    keep: Sequence[str] = ("doc_id",),
    ids_column: str = "ids",
) -> DataFrame:
    """Return each row's `keep` columns and `decoded` text, skipping null and unknown token IDs.

    A tokenizer with a byte-level decoder restores the text; one without a decoder returns the
    tokens joined by spaces. A null list decodes to an empty string.
    """
    get_codec = _distribute_codec(df.sparkSession, tokenizer_path)
    ids = F.coalesce(column(ids_column), F.array()).cast("array<int>")
    return map_values(
        df, ids, lambda id_lists: [get_codec().decode(id_lists)], "decoded string", keep
    )


class BpeCodec:
    """A byte-level BPE tokenizer that uses the normalizer and pre-tokenizer from `tokenizers`."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merges = MergeTable(
            {
                (vocabulary[left], vocabulary[right]): rank
                for rank, (left, right) in enumerate(pairs)
            },
            [vocabulary[left + right] for left, right in pairs],
        )
        self._inner_ids, self._last_ids = (
            np.array(
                [
                    vocabulary[chr(byte).translate(_BYTE_TO_CODEPOINT) + suffix]
                    for byte in range(256)
                ]
            )
            for suffix in ("", model.get("end_of_word_suffix") or "")
        )

        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})")
        self._special_pieces = pa.array(
            [_SPECIAL_TOKEN_MARKER + token.encode() for token in special_tokens],
            pa.binary(),
        )
        self._special_ids = np.array(list(special_tokens.values()), np.int64)
        self._front = Tokenizer.from_str(
            json.dumps(
                spec
                | {"added_tokens": [], "model": model | {"vocab": {}, "merges": []}}
            )
        )
        preprocessors = spec["normalizer"], spec["pre_tokenizer"]
        self._drops_white_space = preprocessors == (
            _LOWERCASE_NORMALIZER,
            _WORD_PIECE_PRETOKENIZER,
        )
        self._drops_white_space &= all(
            re.fullmatch(r"<\S+", token) for token in special_tokens
        )

        self._restores_bytes = spec["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocabulary | special_tokens).items()
        }
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 2)
        ]
        self._tokens = pa.array(token_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._drops_white_space:
            ids = _encode_deduplicated(
                pc.ascii_split_whitespace(texts), self._encode_words
            )
        else:
            ids = self._encode_split(texts, self._pieces)
        return pa.ListArray.from_arrays(ids.offsets, ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._tokens) - 1
        ids = pc.fill_null(id_lists.flatten(), unknown_id).to_numpy()
        tokens = self._tokens.take(
            np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
        )
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        if tokens.null_count:
            offsets = np.searchsorted(np.flatnonzero(tokens.is_valid()), offsets)
            tokens = tokens.drop_null()
        token_lists = pa.ListArray.from_arrays(offsets, tokens)
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        joined = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        return self._encode_split(words, self._pieces_of_word)

    def _encode_split(
        self, texts: pa.Array, split: Callable[[str], list]
    ) -> RaggedArray:
        pieces = pa.array(
            map(split, texts.to_numpy(False)), pa.list_(pa.binary()), size=len(texts)
        )
        return _encode_deduplicated(pieces, self._encode_pieces)

    def _pieces_of_word(self, word: str) -> list[str] | list[bytes]:
        if not _PLAIN_WORD_PATTERN.fullmatch(word):
            return self._pieces(word)
        word = word.lower()
        return [word] if word.isalpha() else _WORD_PIECE_PATTERN.findall(word)

    def _pieces(self, text: str) -> list[bytes]:
        pieces, normalizer = [], self._front.normalizer
        for i, segment in enumerate(self._around_special.split(text)):
            if i % 2:
                pieces.append(_SPECIAL_TOKEN_MARKER + segment.encode())
            else:
                segment = (
                    segment if normalizer is None else normalizer.normalize_str(segment)
                )
                pre_tokens = self._front.pre_tokenizer.pre_tokenize_str(segment)
                pieces += [_token_to_bytes(piece) for piece, _ in pre_tokens if piece]
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> RaggedArray:
        special_idx = pc.index_in(pieces, self._special_pieces).fill_null(-1).to_numpy()
        data, offsets = to_utf8_bytes(
            pc.if_else(special_idx >= 0, _SPECIAL_TOKEN_MARKER, pieces)
        )
        symbols = self._inner_ids[data].astype(np.int32)
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_ids[data[last_idx]]
        symbols[last_idx[special_idx >= 0]] = self._special_ids[
            special_idx[special_idx >= 0]
        ]
        return self._merges.apply(RaggedArray(symbols, offsets))


def _encode_deduplicated(
    parts: pa.ListArray, encode_distinct: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Return the concatenated token IDs for each list of parts, encoding distinct parts once."""
    dict_array = parts.flatten().dictionary_encode()
    encoded = encode_distinct(dict_array.dictionary)
    ids = to_ragged_array(
        pa.ListArray.from_arrays(encoded.offsets, encoded.values).take(
            dict_array.indices
        )
    )
    return RaggedArray(ids.values, ids.offsets[parts.offsets.to_numpy()])


def _token_to_bytes(token: str) -> bytes:
    restored = token.translate(_CODEPOINT_TO_BYTE)
    return restored.encode("latin-1" if max(restored) <= "\xff" else "utf-8")


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(spec["normalizer"]),
    )
    if (
        model.get("type", "BPE") != "BPE"
        or any(map(model.get, model_options))
        or any(token[name] for token in spec["added_tokens"] for name in token_options)
        or "ByteLevel" not in json.dumps(spec["pre_tokenizer"])
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
    ):
        raise ValueError(
            "only byte-level BPE tokenizers with literal special tokens are supported"
        )


def _distribute_codec(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], BpeCodec]:
    """Broadcast the tokenizer definition and return a getter that caches the codec per worker."""
    definition = Path(tokenizer_path).read_text("utf-8")
    _check_supported(json.loads(definition))
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_codec() -> BpeCodec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = BpeCodec(broadcast.value["definition"])
        return broadcast.value["codec"]

    return get_codec
