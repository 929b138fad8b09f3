"""Secret scans: exact patterns, and a linear-chain conditional random field for the rest.

Rules find assigned values, access keys and long hexadecimal strings. The chain
model learns what a secret looks like - token shapes, words before it, the kind
of file - from the rules' own findings and from made-up secrets of other kinds
placed in texts of the corpus. It tags tokens as beginning, inside or outside a
secret. A secret holds no white space and has a least length, so
every stretch without white space that is long enough is decoded.
"""

from __future__ import annotations

import ast
import random
import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.llm.tables import bounded_sample

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])")
HINT = re.compile(r"(?i)pass|secret|token|key|auth|bearer|credential")
CODE_SIGNS = ("{", "();", "= ", "def ", "#include")
OUTSIDE, BEGIN, INSIDE = range(3)
LOOK_BACK = 32
MAX_SAMPLE = 20_000
MADE_UP = 2_000
PIECE_TOKENS = 24
FEATURES = 4096
STEPS = 300
MIN_SECRET = 12
STRETCH = re.compile(rf"(?<!\S)\S{{{MIN_SECRET},}}")
PLACEHOLDER = "[secret]"
# How secrets that no rule finds stand in texts; training fills in random, made-up ones.
SETTINGS = ("Authorization: Bearer {}", "https://admin:{}@db.example.org/main", "mysql --password {} --host db", "app password {} for mail",
            "AccountKey={};Endpoint=core", "aws_secret_access_key = {}", "private key {}", "auth {}", "credentials: admin/{}", "X-Auth: {}",
            "redis://:{}@cache.example.org", "Server=db;Pwd={};Timeout=5")
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = (LETTERS + LETTERS.upper(), LETTERS + "0123456789", LETTERS.upper() + "0123456789", LETTERS + LETTERS.upper() + "0123456789")


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of what the rules find, by start and then kind; leftmost and non-overlapping per kind."""
    found = [(*m.span(), 0) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED]
    found += [(*m.span(), 1) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    return [(s, e, KINDS[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2]))]


class Covered:
    """The stretches of a text that some of ``spans`` cover, for quick lookups."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.ends) and self.starts[at] < end


def _shape(token: str) -> str:
    if not token.isalnum():
        return f"sign {token}" if token in "=:\"'/.-_+" else "sign"
    size = sum(len(token) >= n for n in (2, 6, 12, 16, 24, 40))
    digits, upper, lower = any("0" <= c <= "9" for c in token), token != token.lower(), token != token.upper()
    mixed = len(CHANGE.findall(token)) * 5 > len(token)
    return f"{'d' * digits}{'U' * upper}{'l' * lower}{'m' * mixed}{size}"


def _features(tokens: list[str], before: str, file: str) -> list[list[int]]:
    """Feature numbers of each token of a stretch, given the text before it and the kind of file."""
    shapes = ["start", *map(_shape, tokens), "end"]
    hint = "hint" if HINT.search(before) else ""
    out = []
    for i, token in enumerate(tokens, 1):
        names = (f"is {shapes[i]}", f"after {shapes[i - 1]}", f"before {shapes[i + 1]}", f"{hint} {shapes[i]}", f"{file} {shapes[i][:1]}", "any")
        out.append([_feature_number(n) for n in names])
        hint = "hint" if HINT.search(token) else hint
    return out


@cache
def _feature_number(name: str) -> int:
    return zlib.crc32(name.encode()) % FEATURES


def _file_kind(text: str) -> str:
    return "code" if sum(s in text for s in CODE_SIGNS) >= 3 else "prose"


def _stretches(text: str) -> Iterator[tuple[int, list[str], list[list[int]]]]:
    """(start, tokens, features) of every stretch that may hold a secret."""
    file = _file_kind(text)
    for m in STRETCH.finditer(text):
        tokens = TOKEN.findall(m[0])
        yield m.start(), tokens, _features(tokens, text[max(0, m.start() - LOOK_BACK):m.start()], file)


def with_made_up_secret(text: str, settings: Sequence[str] = SETTINGS) -> tuple[str, tuple[int, int]]:
    """``text`` with a random secret in one of ``settings`` put between two of its words, and where it stands; always the same for a text."""
    pick = random.Random(zlib.crc32(text.encode("utf-8", "surrogatepass")))
    before, after = pick.choice(settings).split("{}")
    secret = "".join(pick.choices(pick.choice(ALPHABETS), k=pick.randrange(16, 41)))
    gap = text.find(" ", pick.randrange(len(text) + 1))
    at = gap if gap >= 0 else len(text)
    start = at + 1 + len(before)
    return f"{text[:at]} {before}{secret}{after} {text[at:]}", (start, start + len(secret))


def _examples(text: str, known: Iterable[tuple[int, int]] = ()) -> Iterator[tuple[tuple, tuple]]:
    """Feature and tag sequences of a text, tagged by the rules and ``known`` secrets; long stretches come in consecutive pieces.

    Stretches with a long plain number are left out: the rules can't tell what it is.
    """
    values = [*known, *(m.span(2) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED)]
    others = [(s, e, text[s:e].isdecimal()) for s, e, kind in rule_spans(text) if kind != "assign"]
    secrets = Covered(values + [(s, e) for s, e, number in others if not number])
    numbers = Covered((s, e) for s, e, number in others if number)
    for start, tokens, features in _stretches(text):
        if numbers.touches(start, start + sum(map(len, tokens))):
            continue
        tags, at = [], start
        for token in tokens:
            inside = secrets.touches(at, at + 1)
            tags.append(OUTSIDE if not inside else INSIDE if tags and tags[-1] != OUTSIDE else BEGIN)
            at += len(token)
        for i in range(0, len(tags), PIECE_TOKENS):
            yield tuple(map(tuple, features[i:i + PIECE_TOKENS])), tuple(tags[i:i + PIECE_TOKENS])


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


def fit(sequences: list[tuple[tuple, tuple, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token weights (feature x tag) and transition weights (tag x tag) of greatest likelihood.

    ``sequences`` are feature numbers, tags and how often the pair occurred.
    Gradients come from the forward-backward recursion over all sequences at once.
    """
    w, t = np.zeros((FEATURES, 3)), np.zeros((3, 3))
    if not sequences:
        w[:, OUTSIDE] = 1
        return w, t
    size = max(len(tags) for _, tags, _ in sequences)
    x = np.zeros((len(sequences), size, len(sequences[0][0][0])), int)
    y, real = np.zeros((len(sequences), size), int), np.zeros((len(sequences), size), bool)
    for i, (features, tags, _) in enumerate(sequences):
        x[i, :len(tags)], y[i, :len(tags)], real[i, :len(tags)] = features, tags, True
    n = np.sqrt([c for _, _, c in sequences])
    n /= n.sum()
    gold = np.eye(3)[y] * real[..., None]
    pairs = np.einsum("nla,nlb,n->ab", gold[:, :-1], gold[:, 1:], n)
    moment = [np.zeros_like(w), np.zeros_like(t)], [np.zeros_like(w), np.zeros_like(t)]
    for step in range(1, STEPS + 1):
        emit = w[x].sum(2) * real[..., None]
        move = np.where(real[:, 1:, None, None], t, np.where(np.eye(3, dtype=bool), 0.0, -1e9))
        ahead, back = np.zeros_like(emit), np.zeros_like(emit)
        ahead[:, 0] = emit[:, 0]
        for i in range(1, size):
            ahead[:, i] = emit[:, i] + _logsumexp(ahead[:, i - 1, :, None] + move[:, i - 1], 1)
        for i in range(size - 2, -1, -1):
            back[:, i] = _logsumexp(move[:, i] + (emit[:, i + 1] + back[:, i + 1])[:, None, :], 2)
        z = _logsumexp(ahead[:, -1], 1)
        tag = np.exp(ahead + back - z[:, None, None]) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + move + (emit + back)[:, 1:, None, :] - z[:, None, None, None]) * real[:, 1:, None, None]
        missed = np.repeat(((gold - tag) * n[:, None, None]).reshape(-1, 3), x.shape[2], 0)
        slope = np.stack([np.bincount(x.ravel(), m, FEATURES) for m in missed.T], 1)
        slopes = slope - 1e-4 * w, pairs - np.einsum("nlab,n->ab", pair, n) - 1e-4 * t
        for k, (weights, g) in enumerate(zip((w, t), slopes)):
            moment[0][k] = 0.9 * moment[0][k] + 0.1 * g
            moment[1][k] = 0.99 * moment[1][k] + 0.01 * g * g
            weights += 0.1 * (moment[0][k] / (1 - 0.9**step)) / (np.sqrt(moment[1][k] / (1 - 0.99**step)) + 1e-8)
    return w, t


def decode(emit: np.ndarray, move: np.ndarray) -> list[int]:
    """The likeliest tags (Viterbi); a tag INSIDE only follows BEGIN or INSIDE."""
    move = move.copy()
    move[OUTSIDE, INSIDE] = -np.inf
    best, back = emit[0] + [0, 0, -np.inf], []
    for e in emit[1:]:
        paths = best[:, None] + move
        back.append(paths.argmax(0))
        best = paths.max(0) + e
    tags = [int(best.argmax())]
    for b in reversed(back):
        tags.append(int(b[tags[-1]]))
    return tags[::-1]


def model_spans(text: str, model: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, str]]:
    """(start, end, "model") of the secrets that the chain model finds."""
    found = []
    for start, tokens, features in _stretches(text):
        tags = decode(model[0][features].sum(1), model[1])
        begin = None
        for token, tag in zip([*tokens, ""], [*tags, OUTSIDE]):
            if begin is not None and tag != INSIDE:
                if start - begin >= MIN_SECRET:
                    found.append((begin, start, "model"))
                begin = None
            if tag == BEGIN:
                begin = start
            start += len(token)
    return found


def all_spans(text: str | None, model: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, str]]:
    """The rules' spans and those of the model's that touch none of them, by start."""
    rules = rule_spans(text or "")
    ruled = Covered((s, e) for s, e, _ in rules)
    more = [m for m in model_spans(text or "", model) if not ruled.touches(m[0], m[1])]
    return sorted(rules + more, key=lambda x: (x[0], (*KINDS, "model").index(x[2])))


def train(docs: DataFrame, max_sample: int = MAX_SAMPLE, made_up: int = MADE_UP, settings: Sequence[str] = SETTINGS) -> tuple[np.ndarray, np.ndarray]:
    """Fit the chain model on at most ``max_sample`` documents tagged by the rules.

    ``made_up`` of them are read once more with a made-up secret in one of
    ``settings``. The documents are read in the tasks; the driver gets the
    distinct feature and tag sequences with their counts.
    """
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for text, planted in zip(batch["text"], batch["planted"]):
                if planted:
                    text, (start, end) = with_made_up_secret(text, settings)
                    at = text.rfind(" ", 0, max(0, start - LOOK_BACK)) + 1
                    seen.update(map(repr, _examples(text[at:end + LOOK_BACK], [(start - at, end - at)])))
                else:
                    seen.update(map(repr, _examples(text)))
        if seen:
            yield pd.DataFrame({"example": list(seen), "n": list(seen.values())})

    texts = docs.select("doc_id", "text").where("text <> ''")
    rows = bounded_sample(texts, max_sample).withColumn("planted", F.lit(False)).union(
        bounded_sample(texts, made_up).withColumn("planted", F.lit(True))).select("text", "planted")
    seen = rows.mapInPandas(collect, "example string, n long").groupBy("example").agg(F.sum("n").alias("n")).orderBy("example").collect()
    return fit([(*ast.literal_eval(r["example"]), r["n"]) for r in seen])


def scan(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id, text``).

    ``spans`` lists start, end (exclusive, in code points) and kind of each
    secret; a NULL or empty text has none.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<start:int,end:int,kind:string>>")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield s.map(lambda t: [{"start": a, "end": b, "kind": k} for a, b, k in all_spans(t, held.value)])

    return docs.select("doc_id", batch("text").alias("spans"))


def redact_documents(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``docs`` with a placeholder for every secret in ``text``; other columns and rows stay as they are."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield s.map(lambda t: redact(t, all_spans(t, held.value)))

    return docs.withColumn("text", batch("text"))


def redact(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    if not spans:
        return text
    out, at = [], 0
    for start, end, _ in spans:
        if end > at:
            out += [text[at:start], PLACEHOLDER] if start >= at else []
            at = end
    return "".join(out) + text[at:]
