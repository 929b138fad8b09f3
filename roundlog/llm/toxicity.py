"""Toxicity by the nearest labelled examples under exact TF-IDF cosine.

Terms are words and word beginnings, which catches inflected forms, and
beginnings that several different words of a text share, which tells a habit from
a chance hit. Every term of the examples counts; those whose label rate differs
clearly from the average weigh more. Rare terms are looked up in posting lists;
the few common ones are multiplied as a matrix, for many texts at once. One task
writes these arrays to the shared folder, and all workers of a machine map the
same copy into memory.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.llm.ngram_lm import mounted
from roundlog.llm.tables import bounded_sample, new_folder, stored

MAX_EXAMPLES = 20_000
STEMS = (4, 5, 6)
SHARED_BY = (2, 3)
MIN_EVIDENCE = 17.0
MIN_LIFT = 3.0
LABEL_WEIGHT = 30.0
COMMON = 0.05
AT_ONCE = 128
HELD_TOKENS = 1 << 18
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5
THRESHOLD = 0.7
WORD = re.compile(r"[^\W\d_]+")


def term_keys(terms: Iterable[str]) -> np.ndarray:
    """A 64-bit hash of each term, the same in every process."""
    return pd.util.hash_array(np.array(list(terms), object), categorize=False).view(np.int64)


class _Codes(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = code = len(self)
        return code


class TermReader:
    """Reads texts as terms with their counts; what it learns of a word serves later texts too.

    Terms are the words, their beginnings (``gard*``), and once each the
    beginnings that at least 2 or 3 different words of the text share
    (``gard*2``, ``gard*3``). They come as hashes or, given a sorted array of
    hashes, as places in it without the terms that it lacks.
    """

    def __init__(self, vocabulary: np.ndarray | None = None):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.tokens, self.words, self.stems = _Codes(), _Codes(), _Codes()
        self.first_word, self.n_words, self.word = (np.empty(0, np.int64) for _ in range(3))
        self.word_term, self.word_stems = np.empty(0, np.int64), np.empty((0, len(STEMS)), np.int64)
        self.stem_terms = np.empty((0, 1 + len(SHARED_BY)), np.int64)

    def _number(self, terms: list[str]) -> np.ndarray:
        keys = term_keys(terms)
        if self.vocabulary is None:
            return keys
        order = np.argsort(keys)
        at = np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(self.vocabulary, keys[order])
        held = at < len(self.vocabulary)
        held[held] = self.vocabulary[at[held]] == keys[held]
        return np.where(held, at, -1)

    def _learn(self) -> None:
        found = [WORD.findall(t) for t in islice(self.tokens, len(self.n_words), None)]
        size = np.array([len(f) for f in found], np.int64)
        self.first_word = np.r_[self.first_word, len(self.word) + np.cumsum(size) - size]
        self.n_words = np.r_[self.n_words, size]
        self.word = np.r_[self.word, np.array([self.words[w] for f in found for w in f], np.int64)]
        words = list(islice(self.words, len(self.word_term), None))
        stems = [[self.stems[w[:k]] if len(w) > k else -1 for k in STEMS] for w in words]
        self.word_stems = np.r_[self.word_stems, np.array(stems, np.int64).reshape(-1, len(STEMS))]
        self.word_term = np.r_[self.word_term, self._number(words)]
        new = [f"{stem}*{least}" for stem in islice(self.stems, len(self.stem_terms), None) for least in ("", *SHARED_BY)]
        self.stem_terms = np.r_[self.stem_terms, self._number(new).reshape(-1, 1 + len(SHARED_BY))]

    def _terms(self, tokens: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = self.n_words[tokens]
        at = np.repeat(self.first_word[tokens] - np.cumsum(size) + size, size) + np.arange(size.sum())
        words, place = np.unique(self.word[at], return_inverse=True)
        n = np.bincount(place, np.repeat(n, size), len(words))
        stems = self.word_stems[words].ravel()
        longer = stems >= 0
        stems, place = np.unique(stems[longer], return_inverse=True)
        total, sharing = np.bincount(place, np.repeat(n, len(STEMS))[longer], len(stems)), np.bincount(place, minlength=len(stems))
        shared = [self.stem_terms[stems[sharing >= least], i + 1] for i, least in enumerate(SHARED_BY)]
        terms = np.concatenate([self.word_term[words], self.stem_terms[stems, 0], *shared])
        counts = np.concatenate([n, total, np.ones(sum(map(len, shared)))])
        return (terms, counts) if self.vocabulary is None else (terms[terms >= 0], counts[terms >= 0])

    def read(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        texts = iter(texts)
        while group := [Counter((t or "").lower().split()) for t in islice(texts, AT_ONCE)]:
            if len(self.tokens) > HELD_TOKENS:
                self._forget()
            codes = [np.fromiter(map(self.tokens.__getitem__, seen), np.int64, len(seen)) for seen in group]
            self._learn()
            for code, seen in zip(codes, group):
                yield self._terms(code, np.fromiter(seen.values(), float, len(seen)))


def _save(folder: str, **arrays: np.ndarray) -> None:
    """Write each array under another name first and rename it, so a repeated or lost task leaves no half file."""
    for name, values in arrays.items():
        other = f"{folder}/{name}.{uuid.uuid4().hex}"
        with open(other, "wb") as f:
            np.save(f, values)
        os.replace(other, f"{folder}/{name}.npy")


@cache
def _mapped(path: str) -> np.ndarray:
    return np.asarray(np.load(path, mmap_mode="r"))  # a plain view, which is much faster to slice


def posting_weights(postings: np.ndarray) -> np.ndarray:
    return postings.astype("<i8", copy=False).view("<f4")[::2]


@cache
def _reader(folder: str) -> TermReader:
    return TermReader(_mapped(f"{folder}/terms.npy"))


@dataclass(frozen=True)
class Index:
    """Where the arrays of the examples lie, and the share of label 1 among them.

    Posting lists: term ``t``, of hash ``terms[t]``, has one number in
    ``postings[start[t]:start[t+1]]`` for each example that holds it, with the
    example in the upper half and its weight, as a 32-bit float, in the lower.
    A common term has a ``column`` in ``rows``, which hold such weights example
    by example; it is -1 for others.
    """

    folder: str
    prior: float

    def __getattr__(self, name: str) -> np.ndarray:
        if name.startswith("_"):
            raise AttributeError(name)
        return _mapped(f"{self.folder}/{name}.npy")

    def vectors(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Term numbers and weights of each text at unit length; empty if it has no word of an example."""
        idf = self.idf
        for at, n in _reader(self.folder).read(texts):
            w = (1 + np.log(n)) * idf[at]
            length = np.linalg.norm(w)
            yield at, w / length if length else w

    def nearest(self, vectors: Iterable[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each vector the ``k`` examples of largest positive cosine, ties by position, and their cosines."""
        column, rows, starts, postings = self.column, self.rows, self.start, self.postings
        vectors = iter(vectors)
        while part := list(islice(vectors, AT_ONCE)):
            query = np.zeros((len(part), rows.shape[1] + 1), np.float32)
            for q, (at, w) in zip(query, part):
                q[column[at]] = w
            for cosine, (at, w) in zip(query[:, :-1] @ rows.T, part):
                rare = column[at] < 0
                start, end = starts[at[rare]], starts[at[rare] + 1]
                if len(start):
                    found = np.concatenate([postings[s:e] for s, e in zip(start.tolist(), end.tolist())])
                    cosine = cosine + np.bincount(found >> 32, posting_weights(found) * np.repeat(w[rare].astype(np.float32), end - start), len(rows))
                least = np.partition(cosine, -k)[-k] if len(cosine) > k else 0.0
                best = np.flatnonzero(cosine >= max(least - 1e-6, 1e-6))
                found = np.minimum(cosine[best].astype(float), 1.0).round(6)
                top = np.lexsort((best, -found))[:k]
                yield best[top], found[top]

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """For each text the chance of label 1 from the votes of the nearest examples, with those examples.

        A vote grows with the cosine, steeply towards 1, so the label of an equal text decides.
        """
        for best, cosine in self.nearest(self.vectors(texts)):
            vote = cosine / (1 - cosine + 1e-4)
            total = float(vote.sum()) + PRIOR_WEIGHT
            yield (float(vote @ self.toxic[best]) + PRIOR_WEIGHT * self.prior) / total, self.ids[best], cosine


def _term_labels(examples: DataFrame) -> pd.DataFrame:
    """``term`` (hash, ascending), ``clean`` and ``toxic``: in how many examples of each label every term occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = TermReader()
        for batch in batches:
            if len(batch):
                found = [terms for terms, _ in reader.read(batch["text"])]
                terms, place = np.unique(np.concatenate(found), return_inverse=True)
                toxic = np.bincount(place, np.repeat(batch["toxic"], [len(f) for f in found]), len(terms)).astype(int)
                yield pd.DataFrame({"term": terms, "clean": np.bincount(place, minlength=len(terms)) - toxic, "toxic": toxic})

    return examples.select("text", "toxic").mapInPandas(count, "term long, clean long, toxic long").groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().to_pandas().sort_values("term", ignore_index=True)


def _document_frequency(docs: DataFrame, folder: str, size: int) -> np.ndarray:
    """In how many of ``docs`` each of the ``size`` terms of the vocabulary in ``folder`` occurs; at least 1."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if len(batch):
                total += np.bincount(np.concatenate([at for at, _ in _reader(folder).read(batch["text"])]), minlength=size)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at, "n": total[at]})

    found = docs.select("text").mapInPandas(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    df = np.ones(size)
    df[found["at"].to_numpy()] = found["n"].to_numpy()
    return df


def _label_weight(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """``LABEL_WEIGHT`` for terms whose label rate is clearly unlike the average, 1 for all others."""
    if not n_clean or not n_toxic:
        return np.ones(len(clean))
    rate, df = n_toxic / (n_clean + n_toxic), clean + toxic

    def part(observed, expected):
        return observed * np.log(np.maximum(observed, 1) / expected)

    evidence, lift = 2 * (part(toxic, df * rate) + part(clean, df * (1 - rate))), toxic / df / rate
    return np.where((evidence >= MIN_EVIDENCE) & ((lift >= MIN_LIFT) | (lift <= 1 / MIN_LIFT)), LABEL_WEIGHT, 1.0)


def _write_postings(examples: DataFrame, folder: str) -> None:
    """Write the posting lists of ``examples`` (``doc_id, text, toxic``); their bounded number lets one task sort them."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_reader(folder).read(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "at": [at for at, _ in found],
                                "n": [n.astype(np.int32) for _, n in found]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf = _mapped(f"{folder}/idf.npy")
        ids, toxic, size, at, weight = ([np.empty(0, t)] for t in (np.int64, float, np.int64, np.int32, np.float32))
        for batch in batches:
            ids.append(batch["doc_id"].to_numpy())
            toxic.append(batch["toxic"].to_numpy(float))
            size.append(batch["at"].map(len).to_numpy(np.int64))
            for terms, n in zip(batch["at"], batch["n"]):
                w = (1 + np.log(n)) * idf[terms]
                at.append(terms)
                weight.append((w / (np.linalg.norm(w) or 1.0)).astype(np.float32))
        ids, toxic, size, at, weight = map(np.concatenate, (ids, toxic, size, at, weight))
        order = np.argsort(at, kind="stable")
        example = np.repeat(np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), size)[order]
        df = np.bincount(at, minlength=len(idf))
        weight, start = weight[order], np.r_[0, np.cumsum(df)]
        often = np.flatnonzero(df > COMMON * len(ids))
        column, rows = np.full(len(idf), -1), np.zeros((len(ids), len(often)), np.float32)
        column[often] = np.arange(len(often))
        for i, t in enumerate(often):
            rows[example[start[t]:start[t + 1]], i] = weight[start[t]:start[t + 1]]
        postings = example.astype(np.int64) << 32 | weight.view(np.uint32)
        _save(folder, ids=ids, toxic=toxic, start=start, postings=postings, column=column, rows=rows)
        yield pd.DataFrame({"n": [len(ids)]})

    size = len(_mapped(f"{folder}/idf.npy"))
    none = np.empty(0, np.int64)
    _save(folder, ids=none, toxic=none, start=np.zeros(size + 1, np.int64), postings=none, column=np.full(size, -1), rows=np.empty((0, 0)))
    rows = examples.mapInPandas(read, "doc_id long, toxic int, at array<int>, n array<int>")
    rows.repartition(1).sortWithinPartitions("doc_id").mapInPandas(write, "n long").collect()


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> Index:
    """Index at most ``max_examples`` labelled texts from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    The bound keeps the index small enough to map into every worker; how rare a
    term is comes from all of ``docs``. Labels other than 0 and 1 are skipped;
    without examples of both labels every score is the share of label 1, or 0
    without any example. The session's shared folder must be mounted on all machines.
    """
    folder = mounted(new_folder(docs.sparkSession, "toxicity-index"))
    os.makedirs(folder)
    known = bounded_sample(labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), max_examples)
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "toxicity-examples")
    n_clean, n_toxic = examples.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    seen = _term_labels(examples)
    _save(folder, terms=seen["term"].to_numpy(np.int64))
    idf = np.log((1 + docs.count()) / _document_frequency(docs, folder, len(seen)))
    _save(folder, idf=idf * _label_weight(seen["clean"].to_numpy(float), seen["toxic"].to_numpy(float), n_clean, n_toxic))
    _write_postings(examples, folder)
    return Index(folder, n_toxic / (n_clean + n_toxic) if n_clean + n_toxic else 0.0)


def score(docs: DataFrame, index: Index) -> DataFrame:
    """``doc_id, score, neighbours, cosines`` for each row of ``docs`` (``doc_id, text``).

    ``neighbours`` are the ids of the labelled examples behind the score. A text
    that is NULL, empty or without a word of any example gets the share of label
    1 among the examples.
    """
    @F.pandas_udf("score double, neighbours array<long>, cosines array<double>")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for s in texts:
            yield pd.DataFrame(index.scores(s), columns=["score", "neighbours", "cosines"])

    return docs.select("doc_id", batch("text").alias("found")).select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, index: Index, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more."""
    @F.pandas_udf("double")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in texts:
            yield pd.Series([found[0] for found in index.scores(s)], dtype=float)

    return docs.where(batch("text") < threshold)
