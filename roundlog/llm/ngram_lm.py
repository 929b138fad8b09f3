"""Word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark tasks count the corpus and write the model as sorted arrays into a folder
that every worker can open; workers map the arrays into memory, so a model larger
than a worker's memory still serves. Words are numbered by the order of their
64-bit hashes. Counts move between tasks as sorted, difference-coded arrays.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.llm.tables import new_folder, stored

END = b"\n"
TOKENS_PER_PART = 2_000_000
TOKENS_AT_ONCE = 1 << 18
HELD_PAIRS = 1 << 22
HELD_WORDS = 1 << 19
WORD_PARTS = 64


def tokens(text: str | None) -> list[bytes]:
    """The words of a text between white space, A-Z lower-cased, and one end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def _hash(words: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _pack(sorted_values: np.ndarray) -> bytes:
    """Differences as byte planes, which the shuffle's compression shrinks well."""
    return np.diff(sorted_values, prepend=0).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel().cumsum()


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Summed counts of packed (keys, counts) arrays."""
    return _sum_by_key(np.concatenate([_unpack(k) for k in rows["keys"]]),
                       np.concatenate([np.frombuffer(c, np.uint32).astype(np.int64) for c in rows["counts"]]))


def _parts(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pd.DataFrame:
    """One packed row for each value of ``part``, which rises with ``keys``."""
    at = np.flatnonzero(np.r_[True, part[1:] != part[:-1]]) if len(part) else np.empty(0, int)
    ends = np.r_[at[1:], len(part)]
    return pd.DataFrame({"part": part[at], "keys": [_pack(keys[s:e]) for s, e in zip(at, ends)],
                         "counts": [counts[s:e].astype(np.uint32).tobytes() for s, e in zip(at, ends)]})


def _save(path: str, values: np.ndarray) -> None:
    """Write under another name and rename, so a repeated or lost task leaves no half file."""
    other = f"{path}.{uuid.uuid4().hex}"
    with open(other, "wb") as f:
        np.save(f, values)
    os.replace(other, path)


def mounted(folder: str) -> str:
    """The path under which workers open ``folder``; memory maps need a file system, not an object store."""
    if "://" in folder and not folder.startswith("file://"):
        raise ValueError(f"workers can't map files in {folder}; give a folder on a mounted file system")
    return folder.removeprefix("file://").removeprefix("file:")


def _discounts(n: list[int]) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and more, from how many keys have count 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.2, 0.3], [0, 0.95, 1.9, 2.8])


def _of_counts(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


@dataclass(frozen=True)
class Model:
    """Where the arrays lie, and the totals: words, tokens, word pairs and discounts."""

    path: str
    words: int
    total: int
    parts: int
    pair_types: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    word_rest: float

    def array(self, name: str) -> np.ndarray:
        return _mapped(f"{self.path}/{name}.npy")

    def part_of(self, word: np.ndarray | int) -> np.ndarray | int:
        return word * self.parts // (self.words + 2)


@cache
def _mapped(path: str) -> np.ndarray:
    return np.load(path, mmap_mode="r")


@cache
def _vocabulary(path: str) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """First word number of each hash range, and its hashes and counts."""
    hashes = [_mapped(f"{path}/hashes-{i}.npy") for i in range(WORD_PARTS)]
    return np.cumsum([0, *map(len, hashes)]), hashes, [_mapped(f"{path}/counts-{i}.npy") for i in range(WORD_PARTS)]


def _look_up(path: str, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Number (-1: unknown) and count of every token of ``texts``, in one array each."""
    seen = list(dict.fromkeys(w for t in texts for w in t))
    wanted = _hash(seen)
    first, hashes, counts = _vocabulary(path)
    number, count = np.full(len(seen), -1), np.zeros(len(seen), np.int64)
    part = (wanted >> 58) + WORD_PARTS // 2
    order = np.argsort(wanted)
    for i in range(WORD_PARTS):
        at = order[np.searchsorted(part[order], i):np.searchsorted(part[order], i + 1)] if len(hashes[i]) else order[:0]
        place = np.minimum(np.searchsorted(hashes[i], wanted[at]), len(hashes[i]) - 1)
        known = hashes[i][place] == wanted[at]
        number[at[known]], count[at[known]] = first[i] + place[known], counts[i][place[known]]
    index = dict(zip(seen, range(len(seen))))
    at = np.fromiter((index[w] for t in texts for w in t), int, sum(map(len, texts)))
    return number[at], count[at]


def _groups(batches: Iterator[pd.Series]) -> Iterator[list[list[bytes]]]:
    """Token lists of texts in order, about ``TOKENS_AT_ONCE`` tokens at a time."""
    for batch in batches:
        group, size = [], 0
        for text in batch:
            group.append(tokens(text))
            size += len(group[-1])
            if size >= TOKENS_AT_ONCE:
                yield group
                group, size = [], 0
        if group:
            yield group


def _starts(texts: list[list[bytes]]) -> np.ndarray:
    return np.cumsum([0, *map(len, texts[:-1])])


def _before(number: np.ndarray, texts: list[list[bytes]], start: int) -> np.ndarray:
    """The number of the word before each token; ``start`` before a text's first."""
    before = np.r_[start, number[:-1]]
    before[_starts(texts)] = start
    return before


def _count_words(docs: DataFrame, path: str) -> tuple[int, int]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for group in _groups(b["text"] for b in batches):
            for words in group:
                seen.update(words)
            if len(seen) > HELD_WORDS:
                yield pd.DataFrame({"hash": _hash(list(seen)), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pd.DataFrame({"hash": _hash(list(seen)), "n": list(seen.values())})

    def save(rows: pd.DataFrame) -> pd.DataFrame:
        rows, part = rows.sort_values("hash"), rows["part"].iloc[0]
        _save(f"{path}/hashes-{part}.npy", rows["hash"].to_numpy())
        _save(f"{path}/counts-{part}.npy", rows["n"].to_numpy())
        return pd.DataFrame({"words": [len(rows)], "total": [rows["n"].sum()]})

    for i in range(WORD_PARTS):
        _save(f"{path}/hashes-{i}.npy", np.empty(0, np.int64))
        _save(f"{path}/counts-{i}.npy", np.empty(0, np.int64))
    part = F.shiftright("hash", 58) + WORD_PARTS // 2
    words = docs.select("text").mapInPandas(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    sizes = words.withColumn("part", part.cast("int")).groupBy("part").applyInPandas(save, "words long, total long")
    return tuple(x or 0 for x in sizes.agg(F.sum("words"), F.sum("total")).first())


def train(docs: DataFrame, folder: str | None = None) -> Model:
    """Count all rows of ``docs`` (``text``; NULL is an empty text) into a model under ``folder``.

    The folder must be one that the driver and all workers reach as a mounted
    path; by default it lies in the session's shared folder.
    """
    path = mounted(folder or new_folder(docs.sparkSession, "pair-model"))
    os.makedirs(path)
    words, total = _count_words(docs, path)
    parts, width = max(1, -(-total // TOKENS_PER_PART)), words + 2
    start = words

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for group in _groups(b["text"] for b in batches):
            number, _ = _look_up(path, group)
            held.append(np.unique(_before(number, group, start) * width + number, return_counts=True))
            size += len(held[-1][0])
            if size > HELD_PAIRS:
                keys, n = _sum_by_key(*map(np.concatenate, zip(*held)))
                yield _parts(keys, n, keys // width * parts // width)
                held, size = [], 0
        if held:
            keys, n = _sum_by_key(*map(np.concatenate, zip(*held)))
            yield _parts(keys, n, keys // width * parts // width)

    def save_pairs(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        keys, n = _merged(rows)
        low, high = -(-part * width // parts), -(-(part + 1) * width // parts)
        word = keys // width - low
        after = np.stack([np.bincount(word, w, high - low) for w in (n, n == 1, n == 2, n > 2)], 1)
        for name, values in (("pairs", keys), ("pair-counts", n.astype(np.uint32)), ("contexts", after.astype(np.float64))):
            _save(f"{path}/{name}-{part}.npy", values)
        ends, times = np.unique(keys % width, return_counts=True)
        out = _parts(ends, times, ends * parts // width)
        return out.assign(of_counts=[_of_counts(n)] + [[0] * 4] * (len(out) - 1))

    def save_endings(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        keys, n = _merged(rows)
        low, high = -(-part * width // parts), -(-(part + 1) * width // parts)
        _save(f"{path}/endings-{part}.npy", np.bincount(keys - low, n, high - low).astype(np.uint32))
        return pd.DataFrame({"of_counts": [_of_counts(n)], "total": [n.sum()], "above": [[int((n == 1).sum()), int((n == 2).sum()), int((n > 2).sum())]]})

    empty = np.empty(0, np.int64)
    for i in range(parts):
        low, high = -(-i * width // parts), -(-(i + 1) * width // parts)
        for name, values in (("pairs", empty), ("pair-counts", empty), ("contexts", np.zeros((high - low, 4))), ("endings", np.zeros(high - low))):
            _save(f"{path}/{name}-{i}.npy", values)
    packed = "part long, keys binary, counts binary"
    endings = stored(docs.select("text").mapInPandas(count, packed).groupBy("part").applyInPandas(
        save_pairs, f"{packed}, of_counts array<long>"), "endings")
    sums = endings.groupBy("part").applyInPandas(save_endings, "of_counts array<long>, total long, above array<long>").select(
        *(F.sum(F.col("of_counts")[i]) for i in range(4)), F.sum("total"), *(F.sum(F.col("above")[i]) for i in range(3))) if words else None
    found = [x or 0 for x in sums.first()] if sums is not None else [0] * 8
    of_pairs = [x or 0 for x in endings.select(*(F.sum(F.col("of_counts")[i]) for i in range(4))).first()]
    pair, word = _discounts(of_pairs), _discounts(found[:4])
    rest = float(word[1:] @ found[5:]) / found[4] if found[4] else 1.0
    return Model(path, words, total, parts, found[4], tuple(pair), tuple(word), rest)


def _by_part(model: Model, names: list[str], key: np.ndarray) -> Iterator[tuple[np.ndarray, int, list[np.ndarray]]]:
    """Positions of ``key`` (word numbers) in each part, the part's first number, and its arrays."""
    part = model.part_of(key)
    order = np.argsort(part, kind="stable")
    edges = np.searchsorted(part[order], np.arange(model.parts + 1))
    for i in np.flatnonzero(np.diff(edges)):
        yield order[edges[i]:edges[i + 1]], -(-int(i) * (model.words + 2) // model.parts), [model.array(f"{n}-{i}") for n in names]


def log_probabilities(model: Model, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of every token of ``texts`` after its predecessor, and its count in training."""
    number, count = _look_up(model.path, texts)
    before = _before(number, texts, model.words)
    p = np.full(len(number), model.word_rest / (model.words + 1))
    known = np.flatnonzero(number >= 0)
    for at, low, (endings,) in _by_part(model, ["endings"], number[known]):
        n = endings[number[known[at]] - low].astype(float)
        p[known[at]] += (n - np.array(model.word_discounts)[np.minimum(n, 3).astype(int)]) / model.pair_types
    discounts = np.array(model.pair_discounts)
    led = np.flatnonzero(before >= 0)
    for at, low, (contexts, pairs, pair_counts) in _by_part(model, ["contexts", "pairs", "pair-counts"], before[led]):
        at = led[at]
        after = contexts[before[at] - low]
        at, after = at[after[:, 0] > 0], after[after[:, 0] > 0]
        key = np.where(number[at] >= 0, before[at] * (model.words + 2) + number[at], -1)
        order = np.argsort(key)
        place = np.empty(len(at), int)
        place[order] = np.minimum(np.searchsorted(pairs, key[order]), len(pairs) - 1)
        n = np.where(pairs[place] == key, pair_counts[place], 0).astype(float) if len(at) else np.empty(0)
        p[at] = (n - discounts[np.minimum(n, 3).astype(int)] + after[:, 1:] @ discounts[1:] * p[at]) / after[:, 0]
    return np.log10(p), count


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for each row of ``docs`` (``doc_id, text``).

    ``score`` is the log10 probability of the whole text, ``base_score`` that of
    a single-word model with one added to every count. A NULL or empty text
    holds just the end token. A model of no text knows no word.
    """
    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def batch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for group in _groups(iter([texts])):
                p, count = log_probabilities(model, group)
                base = np.log10((count + 1) / (model.total + model.words + 1))
                at = _starts(group)
                rows.append(pd.DataFrame({"n_tokens": [len(t) for t in group], "n_known": np.add.reduceat((count > 0).astype(int), at),
                                          "base_score": np.add.reduceat(base, at), "score": np.add.reduceat(p, at)}))
            yield pd.concat(rows) if rows else pd.DataFrame({c: [] for c in ("n_tokens", "n_known", "base_score", "score")})

    return docs.select("doc_id", batch("text").alias("found")).select("doc_id", "found.*")
