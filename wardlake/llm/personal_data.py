"""Personal data in documents, by patterns and weak supervision.

Four kinds follow fixed patterns: e-mail and IP addresses, payment cards and
phone numbers.  Further spans, long numbers and keys, have no check that tells
them from harmless text, so pattern, word-list and context labelers vote on
each.  Expectation-maximisation over all documents' vote patterns estimates how
reliable each labeler is, and the resulting probabilities train the classifier
that decides which spans count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table, stored
from wardlake.llm.tokens import slices

KINDS = ["email", "ip", "card", "phone", "account", "secret"]
BASE_KINDS = KINDS[:4]

MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+")
HOST = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
DIGITS = re.compile(r"[0-9]([\x20-]?[0-9])+")
DIGIT_GROUP = re.compile(r"[0-9]+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KEY = re.compile(r"(?<![A-Za-z0-9_])(?=[A-Za-z_]{0,40}[0-9])[A-Za-z0-9_]{20,}+")

# Words that announce an account number or a key, in the languages served.
ACCOUNT_WORDS = ["account", "card", "iban", "customer", "member", "passport", "konto", "karte", "compte", "carte", "cuenta", "tarjeta"]
SECRET_WORDS = ["token", "secret", "password", "passwd", "key", "apikey", "credential", "passwort", "clave"]
WORD_LIST = {"account": re.compile(r"\b(" + "|".join(ACCOUNT_WORDS) + r")\b", re.I),
             "secret": re.compile(r"(" + "|".join(SECRET_WORDS) + r")\W*$", re.I)}
CONTEXT = 30


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    votes: str


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Mailbox, @ and host with a dot.  Starting from each @ keeps the time
    linear in texts without spaces."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and MAILBOX.match(text[start - 1]):
            start -= 1
        host = HOST.match(text, at + 1) if start < at else None
        if host:
            done = host.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _votes(kind: str, text: str, start: int, end: int) -> str:
    """One sign per labeler: + personal, - not, 0 no opinion."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    compact = re.sub(r"[^A-Za-z0-9]", "", span)
    if kind == "account":
        form = "+" if 13 <= len(compact) <= 19 else "0"
        variety = "+" if len(set(compact)) >= 5 else "-"
    else:
        form = "+" if re.fullmatch(r"(?i)[0-9a-f]{32,}", compact) else "0"
        variety = "+" if len(set(compact)) >= 10 else "-"
    words = "+" if WORD_LIST[kind].search(before) else "0"
    assigned = "+" if re.search(r"[:=]\s*[\"']?$", before) else "0"
    numbers = "-" if re.search(r"[0-9]\W{0,3}$", before) or re.match(r"\W{0,3}[0-9]", after) else "+"
    return form + variety + words + assigned + numbers


LABELERS = ["form", "variety", "words", "assigned", "numbers"]


def _numbers(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The numbers in a run of digits that is too long for a single one.

    Groups of nine digits or more stand for themselves.  Shorter ones are
    joined up to 19 digits, where possible so that the check digit is right."""
    groups = [m.span() for m in DIGIT_GROUP.finditer(text, start, end)]
    i = 0
    while i < len(groups):
        a, b = groups[i]
        best, digits, j = (b - a >= 9, b - a, i), text[a:b], i + 1
        while b - a < 9 and j < len(groups) and groups[j][1] - groups[j][0] < 9:
            digits += text[slice(*groups[j])]
            if len(digits) > 19:
                break
            best = max(best, (len(digits) >= 9 and 1 + (len(digits) >= 12 and _luhn(digits)), len(digits), j))
            j += 1
        if best[0] and best[1] <= 24:
            yield a, groups[best[2]][1]
        i = best[2] + 1


def find_spans(text: str) -> list[Span]:
    """Base spans (without votes) and candidates with votes, in order."""
    found = []
    if "@" in text:
        found += [Span("email", a, b, "") for a, b in _emails(text)]
    candidates = []
    for m in DIGITS.finditer(text):
        if m.end() - m.start() < 9:
            continue
        digits = re.sub(r"[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span("card", *m.span(), ""))
        elif 9 <= len(digits) <= 24:
            candidates.append(("account", *m.span()))
        elif len(digits) > 24:
            candidates += [("account", *part) for part in _numbers(text, *m.span())]
    found += [Span("ip", *m.span(), "") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    if "+" in text:
        found += [Span("phone", *m.span(), "") for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    candidates += [("secret", *m.span()) for m in KEY.finditer(text) if not m[0].isdigit()]
    taken = sorted((s.start, s.end) for s in found)
    starts, reach, done = [a for a, _ in taken], [0, *accumulate((b for _, b in taken), max)], 0
    for kind, start, end in sorted(candidates, key=lambda c: c[1:]):
        # The furthest end of all spans that begin before this one ends.
        if max(done, reach[bisect_left(starts, end)]) <= start:
            found.append(Span(kind, start, end, _votes(kind, text, start, end)))
            done = end
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def span_table(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points, votes)."""
    schema = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("votes", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            spans = [[s._asdict() for s in find_spans(text or "")] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, schema)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, spans array<struct<kind: string, start: bigint, end: bigint, votes: string>>")


def estimate_reliability(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data.

    Labelers vote independently given the truth; expectation and maximisation
    steps alternate, from a start that trusts every labeler a little."""
    votes = np.array([["-0+".index(v) for v in p] for p in patterns])
    onehot = np.eye(3)[votes]  # pattern, labeler, vote
    chance = np.tile([[0.2, 0.3, 0.5], [0.5, 0.3, 0.2]], (votes.shape[1], 1, 1))  # labeler, truth, vote
    prior = 0.5
    for _ in range(rounds):
        likelihood = np.exp(np.einsum("plv,ltv->pt", onehot, np.log(chance))) * [prior, 1 - prior]
        truth = likelihood / likelihood.sum(1, keepdims=True)
        weight = truth * counts[:, None]
        # Pseudo-counts keep a labeler's reliability away from 0 and 1.
        chance = np.einsum("plv,pt->ltv", onehot, weight) + [[1, 1.5, 2.5], [2.5, 1.5, 1]]
        chance /= chance.sum(2, keepdims=True)
        prior = (weight[:, 0].sum() + 1) / (counts.sum() + 2)
    return truth[:, 0]


def train_classifier(patterns: list[str], counts: np.ndarray, truth: np.ndarray, steps: int = 400) -> np.ndarray:
    """Probabilities of a logistic model of the votes, fitted to ``truth``."""
    signs = np.array([[{"-": -1.0, "0": 0.0, "+": 1.0}[v] for v in p] + [1.0] for p in patterns])
    weights, share = np.zeros(signs.shape[1]), counts / counts.sum()
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-signs @ weights))
        weights -= signs.T @ (share * (guess - truth)) + 1e-3 * weights
    return 1 / (1 + np.exp(-signs @ weights))


def accepted_patterns(spans: DataFrame) -> list[str]:
    """``kind:votes`` of the candidates that count as personal data, learned
    from the vote patterns of all documents (at most 3 to the power of the
    labelers per kind)."""
    rows = (spans.select(F.explode("spans").alias("s")).where("s.votes != ''")
            .groupBy("s.kind", "s.votes").count().collect())
    accepted = []
    for kind in KINDS[len(BASE_KINDS):]:
        own = sorted((r["votes"], r["count"]) for r in rows if r["kind"] == kind)
        if own:
            patterns, counts = [v for v, _ in own], np.array([n for _, n in own], float)
            scores = train_classifier(patterns, counts, estimate_reliability(patterns, counts))
            accepted += [f"{kind}:{p}" for p, s in zip(patterns, scores) if s >= 0.5]
    return accepted


def detect(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of each document, in order.

    Base spans always stay.  Null and empty texts have no spans, repeated rows
    get equal ones, null ids are kept and other columns are ignored.
    """
    spans = stored(span_table(docs), "personal-data")
    accepted = accepted_patterns(spans)
    return spans.select("doc_id", F.transform(
        F.filter("spans", lambda s: (s["votes"] == "") | F.concat_ws(":", s["kind"], s["votes"]).isin(accepted)),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def mask(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle
    brackets, where spans overlap by that of the first.  All rows, columns and
    null texts stay."""
    accepted = set(accepted_patterns(stored(span_table(docs), "personal-data")))

    def hide(text: str | None) -> str | None:
        out, done = [], 0
        for kind, start, end, votes in find_spans(text or ""):
            if not votes or f"{kind}:{votes}" in accepted:
                if start >= done:
                    out += [text[done:start], f"<{kind}>"]
                done = max(done, end)
        return "".join(out) + text[done:] if out else text

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([hide(t) for t in batch["text"].to_pylist()], pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return docs.mapInArrow(replace, docs.schema)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = detect(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *[F.size(of_kinds(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of_kinds(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
