"""Language of documents by a small recurrent network over bytes.

A bidirectional gated recurrent network, trained here with numpy by
backpropagation through time, gives every byte position of a text a probability
for each language; a document's probability is the mean over its positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table
from wardlake.llm.tokens import slices

# The network is fitted on at most about this many documents per language, and
# on one passage of PASSAGE characters of each.
DOCS_PER_LANGUAGE = 600
PASSAGE = 384
HIDDEN = 8
TRAIN_STEPS, TRAIN_BATCH, TRAIN_WINDOW = 260, 384, 48
# Texts are read in windows of so many bytes, each from a fresh state.
WINDOW = 128
WINDOWS_AT_ONCE = 2048

# Upper-case ASCII letters count as lower-case ones.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class ByteTagger:
    """Weights of the network: per direction input rows ``x`` (one per byte) and
    recurrent matrix ``u`` for the update gate, reset gate and candidate, and
    the output layer ``v`` with bias ``b``."""

    def __init__(self, languages: list[str], seed: int = 0):
        random, h = np.random.default_rng(seed), HIDDEN
        self.languages = languages
        self.weights = {
            **{f"x{d}": random.normal(0, 0.3, (256, 3 * h)).astype(np.float32) for d in "fb"},
            **{f"u{d}": random.normal(0, 0.3, (h, 3 * h)).astype(np.float32) for d in "fb"},
            **{f"v{d}": random.normal(0, 0.3, (h, len(languages))).astype(np.float32) for d in "fb"},
            "b": np.zeros(len(languages), np.float32),
        }

    def _run(self, codes: np.ndarray, direction: str, trace: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """The state, (hidden, window), after each time step; ``codes`` is
        (time, window)."""
        x, u, h = self.weights[f"x{direction}"], self.weights[f"u{direction}"].T.copy(), HIDDEN
        state = np.zeros((h, codes.shape[1]), np.float32)
        for t in range(len(codes)) if direction == "f" else range(len(codes) - 1, -1, -1):
            inputs, recurrent = np.ascontiguousarray(x.take(codes[t], 0).T), u @ state
            gates = inputs[:2 * h]
            gates += recurrent[:2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset, candidate = gates[:h], gates[h:], inputs[2 * h:]
            candidate += reset * recurrent[2 * h:]
            np.tanh(candidate, out=candidate)
            if trace is not None:
                trace.append((t, state.T, update.T, reset.T, candidate.T, recurrent[2 * h:].T))
            state = state - candidate
            state *= update
            state += candidate
            yield t, state

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """(time, language, window)"""
        scores = np.empty((len(codes), len(self.languages), codes.shape[1]), np.float32)
        out = {d: self.weights[f"v{d}"].T.copy() for d in "fb"}
        for t, state in self._run(codes, "f"):
            np.matmul(out["f"], state, out=scores[t])
        for t, state in self._run(codes, "b"):
            scores[t] += out["b"] @ state
        scores += self.weights["b"][:, None]
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def _gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy."""
        h, traces, states = HIDDEN, {"f": [], "b": []}, {}
        for d in "fb":
            states[d] = np.empty((*codes.shape, h), np.float32)
            for t, state in self._run(codes, d, traces[d]):
                states[d][t] = state.T
        scores = states["f"] @ self.weights["vf"] + states["b"] @ self.weights["vb"] + self.weights["b"]
        error = np.exp(scores - scores.max(-1, keepdims=True))
        error /= error.sum(-1, keepdims=True)
        error[:, np.arange(len(labels)), labels] -= 1
        error /= codes.size
        bytes_seen = np.zeros((codes.size, 256), np.float32)
        bytes_seen[np.arange(codes.size), codes.ravel()] = 1
        out = {"b": error.sum((0, 1))}
        for d in "fb":
            out[f"v{d}"] = np.einsum("tnh,tnl->hl", states[d], error, optimize=True)
            from_output = error @ self.weights[f"v{d}"].T
            u, du = self.weights[f"u{d}"], np.zeros_like(self.weights[f"u{d}"])
            dx, later = np.empty((*codes.shape, 3 * h), np.float32), np.zeros((codes.shape[1], h), np.float32)
            for t, before, update, reset, candidate, recurrent in reversed(traces[d]):
                ds = from_output[t] + later
                dc = ds * (1 - update) * (1 - candidate ** 2)
                # The gates are (1 + tanh a) / 2, whose slope in a is 2 g (1 - g).
                du_gate = ds * (before - candidate) * 2 * update * (1 - update)
                dr_gate = dc * recurrent * 2 * reset * (1 - reset)
                dx[t] = np.concatenate([du_gate, dr_gate, dc], 1)
                dg = np.concatenate([du_gate, dr_gate, dc * reset], 1)
                du += before.T @ dg
                later = ds * update + dg @ u.T
            out[f"u{d}"] = du
            out[f"x{d}"] = bytes_seen.T @ dx.reshape(codes.size, -1)
        return out

    def fit(self, passages: list[bytes], labels: np.ndarray, seed: int = 0) -> None:
        """Adam over random windows; languages are drawn equally often."""
        random = np.random.default_rng(seed)
        rows = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        mean, square = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        for step in range(1, TRAIN_STEPS + 1):
            wanted = np.arange(TRAIN_BATCH) % len(self.languages)
            chosen = np.array([random.choice(rows[i]) for i in wanted])
            codes = np.full((TRAIN_BATCH, TRAIN_WINDOW), 32, np.uint8)
            for i, row in enumerate(chosen):
                start = random.integers(0, max(1, len(passages[row]) - TRAIN_WINDOW + 1))
                piece = np.frombuffer(passages[row][start:start + TRAIN_WINDOW], np.uint8)
                codes[i, :len(piece)] = LOWER[piece]
            rate = 0.03 * (1 - step / (TRAIN_STEPS + 1))
            for key, g in self._gradients(codes.T.copy(), wanted).items():
                mean[key] += 0.1 * (g - mean[key])
                square[key] += 0.01 * (g * g - square[key])
                self.weights[key] -= rate * (mean[key] / (1 - 0.9 ** step)) / (np.sqrt(square[key] / (1 - 0.99 ** step)) + 1e-8)

    def documents(self, texts: pa.Array) -> np.ndarray:
        """Mean probabilities of each text's positions: (text, language)."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        size = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        count = -(-size // WINDOW)
        doc = np.repeat(np.arange(len(size)), count)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
        total = np.zeros((len(size), len(self.languages)))
        for a in range(0, len(doc), WINDOWS_AT_ONCE):
            d, s = doc[a:a + WINDOWS_AT_ONCE], start[a:a + WINDOWS_AT_ONCE]
            there = np.arange(WINDOW)[:, None] < size[d] - s
            codes = np.where(there, LOWER[data[np.minimum(offsets[d] + s + np.arange(WINDOW)[:, None], len(data) - 1)]], 32)
            found = self.probabilities(codes.astype(np.uint8))
            np.add.at(total, d, np.einsum("tln,tn->nl", found, there.astype(np.float32)))
        return total / np.maximum(size, 1)[:, None]


def train(docs: DataFrame, usable: Column) -> ByteTagger | None:
    """Fit a network on a bounded sample of the ``usable`` rows that have a
    text and a ``lang``; None if there are none."""
    labelled = docs.select("doc_id", "text", "lang").where(usable & F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return None
    languages = sorted(counts)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, DOCS_PER_LANGUAGE / n))])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    start = (draw % F.greatest(F.length("text") - PASSAGE, F.lit(1)) + 1).cast("int")
    sample = (labelled.where(draw / float(1 << 30) < share[F.col("lang")])
              .select("doc_id", "lang", F.col("text").substr(start, F.lit(PASSAGE)).alias("passage")).collect())
    sample = sorted(sample, key=lambda r: (r["doc_id"] is not None, r["doc_id"], r["passage"]))
    found = sorted({r["lang"] for r in sample}) or languages
    tagger = ByteTagger(found)
    if sample:
        tagger.fit([r["passage"].encode() for r in sample], np.array([found.index(r["lang"]) for r in sample]))
    return tagger


def identify(docs: DataFrame, tagger: ByteTagger | None, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """All columns of ``docs`` with the predicted ``language`` and its
    probability ``score``; the arguments name the two columns, which replace
    columns of these names.

    A text that is null or has no letter gets ``und`` and 0.  So does every
    text if there was nothing to learn from.  Repeated rows get equal results.
    """
    columns = [c for c in docs.columns if c not in (language, score)]

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = tagger.documents(batch["text"]) if tagger else np.zeros((batch.num_rows, 1))
            letters = pc.fill_null(pc.match_substring_regex(batch["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
            best = found.argmax(1)
            names = np.array(tagger.languages if tagger else ["und"], object)[best]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(np.where(letters, names, "und"), pa.string()),
                 pa.array(np.where(letters, np.clip(found[np.arange(len(best)), best], 0, 1), 0.0))],
                names=[*columns, language, score])

    schema = docs.select(columns).schema.add(language, "string").add(score, "double")
    return docs.select(columns).mapInArrow(tag, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the
    others, by the checksum of their id, are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    tagger = train(docs, ~held_out)
    return identify(docs.select("doc_id", "text"), tagger).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
