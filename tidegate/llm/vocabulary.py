"""Encode texts as token ids and n-grams for a language model.

A token is a word with its case and punctuation preserved. Two cases are encoded specially, because
a plain n-gram model would not detect the low-quality text they indicate:

* An out-of-vocabulary word is encoded by its shape: the classes of its first and last byte. A rare
  name is then barely penalized, while `WIN!!` or `deal$$$` is as unlikely as in the training text.
* The k-th consecutive repeat of a word is encoded as a special token for k. Otherwise
  `the the the` would score as fluent.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidegate.llm.batches import slice_batches
from tidegate.llm.words import RaggedArray, Words, find_run_starts
from tidegate.storage.scratch import Workspace

# Bytes outside these groups (non-ASCII bytes and lowercase letters) have class 0.
_CHAR_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    "".join(map(chr, range(32))),
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        sum(n for n, group in enumerate(_CHAR_GROUPS, 1) if chr(byte) in group)
        for byte in range(256)
    ]
)
_N_CLASSES = len(_CHAR_GROUPS) + 1
_MAX_REPEAT = 5

START, END = 1, 2
_FIRST_SHAPE_ID = END + _MAX_REPEAT + 1
_FIRST_WORD_ID = _FIRST_SHAPE_ID + _N_CLASSES**2


class Vocabulary(NamedTuple):
    """Hashes of the known words, with their `counts` out of `n_tokens` training tokens."""

    words: pd.Index
    counts: np.ndarray
    n_tokens: int

    @property
    def n_outcomes(self) -> int:
        """The number of distinct tokens that can follow a context."""
        return _FIRST_WORD_ID + len(self.words) - END

    @property
    def id_bits(self) -> int:
        return (_FIRST_WORD_ID + len(self.words)).bit_length()

    def frequencies(self) -> np.ndarray:
        """Estimate each token id's frequency, assuming any shape could cover all unknown words."""
        return np.append(
            np.full(_FIRST_WORD_ID, self.n_tokens - self.counts.sum()), self.counts
        )

    def token_ids(self, texts: pa.Array, leave_one_out: bool = False) -> RaggedArray:
        """Encode each text as token ids.

        With `leave_one_out`, a word in a training text is in the vocabulary only if it occurs at
        least twice in the other training texts.
        """
        words = Words(texts)
        hashes = words.hashes()
        vocab_idx = self.words.get_indexer(hashes.values.view(np.int64))
        if leave_one_out:
            idx = np.flatnonzero(vocab_idx >= 0)
            text_word_ids, _ = pd.factorize(
                hashes.owners()[idx] * len(self.words) + vocab_idx[idx]
            )
            vocab_idx[
                idx[
                    self.counts[vocab_idx[idx]]
                    - np.bincount(text_word_ids)[text_word_ids]
                    < 2
                ]
            ] = -1
        first, last = (
            _BYTE_TO_CLASS[words.data[idx]] for idx in (words.starts, words.ends - 1)
        )
        ids = np.where(
            vocab_idx >= 0,
            _FIRST_WORD_ID + vocab_idx,
            _FIRST_SHAPE_ID + first * _N_CLASSES + last,
        )
        run_starts = find_run_starts(hashes.values, hashes.owners())
        n_repeats = np.arange(len(ids)) - np.repeat(
            run_starts, np.diff(run_starts, append=len(ids))
        )
        return RaggedArray(
            np.where(n_repeats, END + np.minimum(n_repeats, _MAX_REPEAT), ids),
            words.offsets,
        )

    def ngrams(
        self, texts: pa.Array, order: int, leave_one_out: bool = False
    ) -> Iterator[RaggedArray]:
        """Yield each text's token ids plus `END`, then the same ids lagged by 1 to `order` - 1.

        Each text is left-padded with as many `START` tokens as the n-gram order requires.
        """
        ids, offsets = self.token_ids(texts, leave_one_out)
        ids = np.insert(ids, offsets[1:], END)
        offsets = offsets + np.arange(len(offsets))
        yield RaggedArray(ids, offsets)
        for _ in range(order - 1):
            ids = np.roll(ids, 1)
            ids[offsets[:-1]] = START
            yield RaggedArray(ids, offsets)


def learn_vocabulary(
    workspace: Workspace, texts: DataFrame, max_words: int | None = None
) -> Vocabulary:
    """Build a vocabulary from the `text` column, optionally keeping only the top `max_words`.

    Words that occur once are excluded so that they provide training data for the shape tokens.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            hashes = Words(batch["text"]).hashes().values.view(np.int64)
            yield pa.record_batch(
                list(np.unique(hashes, return_counts=True)), ["word", "n"]
            )

    counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    counts = workspace.materialize(counts.groupBy("word").agg(F.sum("n").alias("n")))
    frequent_words = counts.where("n > 1").orderBy(F.desc("n"), "word")
    if max_words is not None:
        frequent_words = frequent_words.limit(max_words)
    words, word_counts = (col.to_numpy() for col in frequent_words.toArrow().columns)
    n_tokens = counts.agg(F.sum("n")).first()[0] or 0
    workspace.release(counts)
    return Vocabulary(pd.Index(words), word_counts, n_tokens)
