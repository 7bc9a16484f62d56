"""Toxicity: a linear-chain conditional random field tags toxic words; its marginals give document scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored
from gridlake.llm.words import WordHasher, Words, chunks

#: Labelled documents that the model is fitted on, taken by a hash of their id, and those that set the chain's weights.
FIT_DOCUMENTS, CHAIN_DOCUMENTS = 20_000, 500
#: Word beginnings, in bytes, that may mark a word as toxic besides the whole word.
PREFIXES = (4, 5, 6, 7, 8, None)
#: Limits between levels of evidence: how much likelier a toxic document holds the word, as a logarithm.
LEVELS = np.array([0.7, 1.4, 2.1, 2.8, 3.5])
MAX_MARKERS = 50_000
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Chain:
    """Weights of the chain: of the label toxic at each level of evidence, of label pairs, and of a toxic start."""

    level: np.ndarray
    pair: np.ndarray
    start: float

    def marginals(self, levels: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each word is toxic, and of each pair of labels with the word before.

        ``first`` marks the first word of each text. The words are cut into columns that are worked on side by
        side: their products of step matrices give each column's entry, from which its words follow.
        """
        n = len(levels)
        width = max(1, int(n ** 0.5))
        height = -(-n // width)
        emit = np.stack([np.ones(len(self.level)), np.exp(self.level)], axis=1)
        steps = np.exp(self.pair)[None] * emit[:, None, :]
        begins = np.repeat((np.array([1.0, np.exp(self.start)]) * emit)[:, None, :], 2, axis=1)
        matrices = np.concatenate([steps, begins, np.eye(2)[None]])
        code = np.full(width * height, len(matrices) - 1)
        code[:n] = levels + len(steps) * first
        # forward: row vectors over columns of ``height`` words
        forward = _scan(matrices, code.reshape(width, height))
        following = np.concatenate([code[1:], [len(matrices) - 1]])
        following[n - 1] = len(matrices) - 1
        turned = matrices.transpose(0, 2, 1)
        backward = _scan(turned, following[::-1].reshape(width, height))[::-1]
        forward, backward = forward[:n], backward[:n]
        both = forward * backward
        toxic = both[:, 1] / both.sum(axis=1)
        before = np.concatenate([[[0.5, 0.5]], forward[:-1]])
        pairs = before[:, :, None] * matrices[code[:n]] * backward[:, None, :]
        return toxic, pairs / pairs.sum(axis=(1, 2), keepdims=True)


def _scan(matrices: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Running products v * M[1] * ... * M[i] for all i, each scaled to sum to 1; code has a row for each column of words."""
    width, height = code.shape
    product = np.repeat(np.eye(2)[None], width, axis=0)
    for i in range(height):
        product = np.einsum("nij,njk->nik", product, matrices[code[:, i]])
        product /= product.sum(axis=(1, 2), keepdims=True)
    vector, entry = np.array([0.5, 0.5]), np.empty((width, 2))
    for column in range(width):
        entry[column] = vector
        vector = vector @ product[column]
        vector = vector / vector.sum()
    found, flat = np.empty((height, width, 2)), matrices.reshape(-1, 4)
    a, b = entry[:, 0], entry[:, 1]
    for i in range(height):
        m = flat[code[:, i]]
        a, b = a * m[:, 0] + b * m[:, 2], a * m[:, 1] + b * m[:, 3]
        total = a + b
        a, b = a / total, b / total
        found[i, :, 0], found[i, :, 1] = a, b
    return found.transpose(1, 0, 2).reshape(-1, 2)


def fit_chain(levels: np.ndarray, first: np.ndarray, toxic: np.ndarray, rounds: int = 40) -> Chain:
    """Weights of highest likelihood for labelled words, by gradient steps on exact marginals."""
    chain = Chain(np.linspace(-4, 2, len(LEVELS) + 1), np.zeros((2, 2)), 0.0)
    previous = np.concatenate([[0], toxic[:-1]])
    inner = ~first
    seen = np.bincount(levels, minlength=len(chain.level))
    want_level = np.bincount(levels, weights=toxic, minlength=len(chain.level))
    want_pair = np.bincount(2 * previous[inner] + toxic[inner], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        p, pairs = chain.marginals(levels, first)
        have = np.bincount(levels, weights=p, minlength=len(chain.level))
        spread = np.bincount(levels, weights=p * (1 - p), minlength=len(chain.level))
        chain.level = np.clip(chain.level + 0.5 * (want_level - have - 0.1 * chain.level) / (spread + 0.1 + 0.001 * seen), -12, 12)
        have_pair = pairs[inner].sum(axis=0)
        step = 0.5 * (want_pair - have_pair - 0.1 * chain.pair) / (have_pair + want_pair + 1)
        chain.pair = np.clip(chain.pair + step - step[0, 0], -6, 6)
    return chain


@dataclass
class ToxicityModel:
    """Words and beginnings of words that mark toxic text, the chain over them, and the scale of document scores."""

    markers: np.ndarray
    weights: np.ndarray
    chain: Chain
    scale: np.ndarray

    def levels(self, words: Words) -> np.ndarray:
        """Level of evidence of each word: that of its strongest marker."""
        best = np.zeros(len(words.starts))
        if len(self.markers):
            for size in PREFIXES:
                hashes = words.hashes(size)
                at = np.minimum(np.searchsorted(self.markers, hashes), len(self.markers) - 1)
                best = np.maximum(best, np.where(self.markers[at] == hashes, self.weights[at], 0))
        return np.searchsorted(LEVELS, best, side="right")

    def tag(self, words: Words) -> np.ndarray:
        """Probability that each word is toxic."""
        first = np.zeros(len(words.starts), dtype=bool)
        first[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
        return self.chain.marginals(self.levels(words), first)[0] if len(first) else np.zeros(0)


def _features(p: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Of each text: 1, the evidence that any word is toxic, the same for each word, and the number of words."""
    n = np.diff(bounds)
    some = np.diff(np.concatenate([[0.0], np.cumsum(-np.log1p(-np.minimum(p, 1 - 1e-6)))])[bounds])
    return np.stack([np.ones(len(n)), np.log(some + 1e-3), np.log(some / np.maximum(n, 1) + 1e-4), np.log1p(n)], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression, by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def _markers(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes that toxic texts hold far more often than others, sorted, and by how much, as a logarithm."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS)
        for batch in batches:
            texts, toxic = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            for begin, end in chunks(texts):
                words = hasher.parse(texts[begin:end])
                text = np.repeat(np.arange(end - begin), np.diff(words.bounds))
                pairs = np.unique(np.concatenate([np.stack([words.hashes(size), text.astype(np.uint64)], axis=1) for size in PREFIXES]), axis=0) \
                    if len(text) else np.zeros((0, 2), dtype=np.uint64)
                marks, at = np.unique(pairs[:, 0], return_inverse=True)
                bad = np.bincount(at, weights=toxic[begin:end][pairs[:, 1].astype(int)], minlength=len(marks)).astype(int)
                yield pa.RecordBatch.from_arrays([pa.array(marks.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(marks)) - bad)],
                                                 ["mark", "bad", "good"])

    totals = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    ratio = (totals.get(0, 0) + 1) / (totals.get(1, 0) + 1)
    weight = F.log((F.col("bad") + 0.1) * ratio / (F.col("good") + 1))
    rows = (sample.select("text", "toxic").mapInArrow(count, "mark long, bad long, good long").groupBy("mark")
            .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad >= 4").withColumn("weight", weight)
            .where(F.col("weight") >= float(LEVELS[0])).orderBy(F.desc("weight"), F.desc("bad"), "mark").limit(MAX_MARKERS)
            .select("mark", "weight").collect())
    marks = np.array([row.mark for row in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(marks)
    return marks[order], np.array([row.weight for row in rows])[order]


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on up to 20,000 documents that ``labels`` (``id_col``, toxic 0 or 1) marks.

    Words are labelled through their document: a word of a toxic document is toxic if it, or its beginning, marks
    toxic documents. One half of the documents gives the markers, the other the chain and the scale of scores.
    """
    chosen = stored(labels.where("toxic IS NOT NULL").select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("toxic"))
                    .orderBy(F.xxhash64("_id"), "toxic").limit(FIT_DOCUMENTS), "toxicity-sample")
    sample = stored(docs.join(chosen, F.col(id_col) == F.col("_id")).select(
        F.coalesce(F.col(text_col), F.lit("")).alias("text"), "toxic", F.xxhash64(text_col).alias("order")), "toxicity-texts")
    model = ToxicityModel(*_markers(sample.where("order % 2 = 0")), Chain(np.zeros(len(LEVELS) + 1), np.zeros((2, 2)), 0.0), np.zeros(4))
    rest = sample.where("order % 2 <> 0")
    hasher, levels, first, toxic = WordHasher(_SEPARATORS), [], [], []
    for row in rest.orderBy("order").limit(CHAIN_DOCUMENTS).select("text", "toxic").collect():
        words = hasher.parse([row.text])
        own = model.levels(words)
        levels.append(own)
        first.append(np.arange(len(own)) == 0)
        toxic.append((own > 1) & (row.toxic == 1))
    if sum(map(len, levels)):
        model.chain = fit_chain(np.concatenate(levels), np.concatenate(first), np.concatenate(toxic).astype(int))
    rows = np.array([[row.toxic, *row.evidence] for row in _tagged(rest, model, ["toxic"]).select("toxic", "evidence").collect()])
    model.scale = _logistic(rows[:, 1:], rows[:, 0]) if len(rows) else model.scale
    return model


def _tagged(docs: DataFrame, model: ToxicityModel, kept: list[str], text_col: str = "text", min_probability: float = 0.5) -> DataFrame:
    """``kept`` columns with evidence (what scores are made of) and spans of toxic words."""
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS)
        for batch in batches:
            texts, evidence, spans = batch.column("_text").to_pylist(), [], []
            for begin, end in chunks(texts):
                words = hasher.parse(texts[begin:end])
                p = model.tag(words)
                evidence += _features(p, words.bounds).tolist()
                chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                base = chars[words.offsets]
                hits = np.flatnonzero(p >= min_probability)
                cuts = np.searchsorted(hits, words.bounds)
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    spans.append([{"start": int(chars[words.starts[h]] - base[i]), "end": int(chars[words.ends[h]] - base[i])} for h in hits[a:b]])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(evidence, pa.list_(pa.float64())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], [*kept, "evidence", "spans"])

    schema = docs.select(*kept).withColumns({"evidence": F.lit(None).cast("array<double>"),
                                             "spans": F.lit(None).cast("array<struct<start:long,end:long>>")}).schema
    return docs.select(*kept, F.col(text_col).alias("_text")).mapInArrow(tag, schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", *, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with toxicity, the probability that the document is toxic, and toxic_spans.

    Spans are the words that are more likely toxic than not, as (start, end) in code points, end exclusive. Null
    and empty texts have no spans and the score of a text without evidence. Only the text is looked at. The new
    columns replace any of the same name; ``keep`` names the columns to return, by default all.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("toxicity", "toxic_spans", "evidence", "spans")]
    terms = F.transform(F.arrays_zip(F.col("evidence").alias("x"), F.array(*map(F.lit, model.scale.tolist())).alias("w")), lambda t: t["x"] * t["w"])
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return _tagged(docs, model, kept, text_col).select(*kept, (1 / (1 + F.exp(-total))).alias("toxicity"), F.col("spans").alias("toxic_spans"))
