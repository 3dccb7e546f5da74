"""Token ids of whole texts, encoded inside Spark's Python workers."""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are encoded in slices of about this many bytes, which bounds the memory
# of a worker whatever the size of Spark's batches.
SLICE_BYTES = 2_500_000
# Distinct chunks remembered by a worker before it starts afresh.
KNOWN_CHUNKS = 1_000_000
# The tokenizer's own results take about a kilobyte a chunk, so new chunks are encoded in batches.
LEARNED_AT_ONCE = 10_000


# The split rule of vocabularies that lower-case words and drop white space.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Texts of Latin-1 characters without apostrophes (contractions) and without
# "<" (special tokens): under WORD_SPLIT they fall into letter runs, single
# digits and runs of other signs, and Unicode normalisation leaves them alone.
PLAIN_TEXT = "^[\\s!-&(-;=-~\u00a1-\u00ff]*$"
PLAIN_PIECE = "^([a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[!-&(-/:;=-@\\[-`{-~]+)$"


class Encoder:
    """Token ids of texts from a ``tokenizers`` file, without special tokens.

    A vocabulary that drops white space encodes a text as the ids of its
    space-separated chunks, one after the other, so each distinct chunk is
    encoded once and looked up afterwards.  Under ``WORD_SPLIT`` plain texts
    are split into its pieces first, which leaves fewer distinct chunks, and
    pieces skip the rules that cannot change them.  Other vocabularies encode
    texts as they are.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        whole, parts = self._ids(["an Ox\n 's  b."]), self._ids(["an", "Ox", "'s", "b."])
        self.by_chunk = whole[0] == sum(parts, []) and self._ids([""]) == [[]]
        rules = json.loads(self.tokenizer.to_str())
        self.by_piece = self.by_chunk and json.dumps(WORD_SPLIT) in json.dumps(rules["pre_tokenizer"]) and all(
            "<" in t["content"] for t in rules["added_tokens"])
        self.pieces = Tokenizer(self.tokenizer.model)
        self.pieces.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = array("I")
        self.starts = array("q", [0])

    def _learn(self, words: list[str]) -> None:
        """Encode chunks that were not seen before."""
        if self.by_piece:
            chunks = pa.array(words, pa.string())
            plain = chunks.filter(pc.match_substring_regex(chunks, PLAIN_PIECE)).to_pylist()
            self._add(plain, [e.ids for e in self.pieces.encode_batch_fast(plain, add_special_tokens=False)])
            words = [w for w in words if w not in self.index]
        self._add(words, self._ids(words))

    def _add(self, words: list[str], encoded: list[list[int]]) -> None:
        for word, ids in zip(words, encoded):
            self.index[word] = len(self.starts) - 1
            self.ids.extend(ids)
            self.starts.append(len(self.ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offset of each text in it (one more
        than there are texts).  A null text has no ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_chunk:
            ids = self._ids(texts.to_pylist())
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)]).astype(np.int64)
            return np.fromiter((i for x in ids for i in x), np.uint32, offsets[-1]), offsets
        if self.by_piece:
            apart = pc.replace_substring_regex(pc.utf8_lower(texts), r"(\pN|[^\pL\pN\s]+)", r" \1 ")
            texts = pc.if_else(pc.match_substring_regex(texts, PLAIN_TEXT), apart, texts)
        chunks = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        coded = pc.dictionary_encode(chunks.flatten())
        words = coded.dictionary.to_pylist()
        if len(self.index) > KNOWN_CHUNKS:
            self._forget()
        new = [w for w in words if w not in self.index]
        for start in range(0, len(new), LEARNED_AT_ONCE):
            self._learn(new[start:start + LEARNED_AT_ONCE])
        # Views, not copies: they end with this call, before the arrays grow again.
        starts = np.frombuffer(self.starts, np.int64)
        row = np.fromiter((self.index[w] for w in words), np.int64, len(words))[coded.indices.to_numpy()]
        first, length = starts[row], starts[row + 1] - starts[row]
        ends = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(first - ends[:-1], length) + np.arange(ends[-1])
        known = np.frombuffer(self.ids, np.uint32) if len(self.ids) else np.empty(0, np.uint32)
        return known[at], ends[chunks.offsets.to_numpy() - chunks.offsets[0].as_py()]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded text size (one row at least)."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, done + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end
        # Spark keeps its Python workers for later steps; what Arrow holds in reserve is memory that those would lack.
        pa.default_memory_pool().release_unused()


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder per worker process; it keeps the chunks it has seen."""
    return Encoder(path)
