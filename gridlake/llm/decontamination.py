"""Benchmark decontamination: a prefix-filtered join of benchmark windows with documents, checked word by word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import stored
from gridlake.llm.words import WordHasher, chunks, run_hashes

WINDOW_WORDS = 13
_SHINGLE_WORDS = 3
#: Benchmark characters searched for in one pass over the documents; bounds what each task holds.
BLOCK_CHARS = 4_000_000
#: Everything in ASCII but digits and letters.
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@dataclass
class Windows:
    """Windows of a block of items: where each begins in ``words``, its length, and its item."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, items: Sequence[tuple[str, str]]) -> Windows:
        words, bounds = WordHasher(_SEPARATORS)([text for _, text in items])
        starts, lengths, owners = [], [], []
        for item, (first, last) in enumerate(zip(bounds[:-1], bounds[1:])):
            length = min(WINDOW_WORDS, last - first)
            if length:
                # A window that an item repeats is looked for once.
                once = first + np.unique(run_hashes(words[first:last], length), return_index=True)[1]
                starts.append(once)
                lengths.append(np.full(len(once), length))
                owners.append(np.full(len(once), item))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, dtype=np.int64)
        return cls(words, join(starts), join(lengths), join(owners), [name for name, _ in items])

    def shingles(self) -> dict[int, np.ndarray]:
        """For each shingle length, the distinct shingles of the windows that use it."""
        found = {}
        for size in range(1, _SHINGLE_WORDS + 1):
            own = np.minimum(self.length, _SHINGLE_WORDS) == size
            if own.any():
                runs = run_hashes(self.words, size)
                found[size] = np.unique(np.concatenate(
                    [runs[self.start[own & (self.length > i + size - 1)] + i] for i in range(WINDOW_WORDS - size + 1)]))
        return found

    def index(self, counts: dict[int, np.ndarray]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """By shingle length: the rarest shingle of each window in order, the window, and the shingle's place in it."""
        found = {}
        for size, known in self.shingles().items():
            own = np.flatnonzero(np.minimum(self.length, _SHINGLE_WORDS) == size)
            runs = run_hashes(self.words, size)
            best, place = np.full(len(own), np.iinfo(np.int64).max), np.zeros(len(own), dtype=np.int64)
            for i in range(WINDOW_WORDS - size + 1):
                fits = np.flatnonzero(self.length[own] >= i + size)
                count = counts[size][np.searchsorted(known, runs[self.start[own[fits]] + i])]
                rarer = count < best[fits]
                best[fits[rarer]], place[fits[rarer]] = count[rarer], i
            keys = runs[self.start[own] + place]
            order = np.argsort(keys, kind="stable")
            found[size] = keys[order], own[order], place[order]
        return found


def _count_shingles(docs: DataFrame, text_col: str, shingles: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How often each of the windows' shingles occurs in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS)
        totals = {size: np.zeros(len(known), dtype=np.int64) for size, known in shingles.items()}
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for begin, end in chunks(texts):
                words, _ = hasher(texts[begin:end])
                for size, known in shingles.items():
                    runs = run_hashes(words, size)
                    at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                    totals[size] += np.bincount(at[known[at] == runs], minlength=len(known))
        for size, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), size)), pa.array(seen), pa.array(total[seen])],
                                             ["size", "shingle", "n"])

    counts = {size: np.zeros(len(known), dtype=np.int64) for size, known in shingles.items()}
    summed = docs.select(text_col).mapInArrow(count, "size long, shingle long, n long").groupBy("size", "shingle").sum("n")
    for size, shingle, n in summed.collect():  # at most one row for each shingle of the block
        counts[size][shingle] = n
    return counts


def _search(windows: Windows, index: dict, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each occurrence of a window in ``words``, and the window."""
    last = np.repeat(bounds[1:], np.diff(bounds))
    first = np.repeat(bounds[:-1], np.diff(bounds))
    starts, found = [], []
    for size, (keys, window, place) in index.items():
        runs = run_hashes(words, size)
        low = np.searchsorted(keys, runs)
        hits = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == runs)
        low, high = low[hits], np.searchsorted(keys, runs[hits], side="right")
        n = high - low
        entry = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
        position = np.repeat(hits, n)
        start, candidate = position - place[entry], window[entry]
        inside = (start >= first[position]) & (start + windows.length[candidate] <= last[position])
        start, candidate = start[inside], candidate[inside]
        for i in range(WINDOW_WORDS):
            need = np.flatnonzero(windows.length[candidate] > i)
            wrong = need[words[start[need] + i] != windows.words[windows.start[candidate[need]] + i]]
            start, candidate = np.delete(start, wrong), np.delete(candidate, wrong)
        starts.append(start)
        found.append(candidate)
    return np.concatenate(starts), np.concatenate(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", *, item_col: str = "item_id",
                       item_text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with n_words, hits and items: the word ranges that benchmark windows cover, and their items.

    Words are runs of ASCII letters and digits and of all other characters above ASCII; A-Z count as a-z. A
    window is 13 words in a row of an item, or all of a shorter item. hits holds the merged ranges of covered
    words as (start, end), end exclusive; items the ids, as text, of items with a window in the document.
    Null and empty texts have no words. ``keep`` names the columns to return besides, by default all; the
    three new columns replace any of the same name.

    A document holds a window only if it holds the window's rarest shingle of three words, so that is all that
    is looked up; shingles are ranked by their count over all documents. A match must fit into the document at
    the shingle's place, and then equal the window word by word. The benchmark is searched for in blocks of
    bounded size, each in one pass over the documents.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("n_words", "hits", "items")]
    names = [*kept, "_text"]
    found = docs.select(*kept, F.col(text_col).alias("_text"), F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    blocks = max(1, -(-(items.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS))
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct()
        windows = Windows.of([tuple(row) for row in own.orderBy("item", "text").collect()])
        index = windows.index(_count_shingles(docs, text_col, windows.shingles()))
        found = _search_all(found if block == 0 else stored(found, "contamination"), names, windows, index)
    return found.drop("_text")


def _search_all(docs: DataFrame, names: list[str], windows: Windows, index: dict) -> DataFrame:
    """Add one block's occurrences to hits and items."""
    schema = docs.schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(_SEPARATORS)
        for batch in batches:
            texts, n_words, hits, items = batch.column("_text").to_pylist(), [], [], []
            before = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist())
            for begin, end in chunks(texts):
                words, bounds = hasher(texts[begin:end])
                start, window = _search(windows, index, words, bounds) if index else (np.zeros(0, dtype=int),) * 2
                order = np.argsort(start, kind="stable")
                start, window = start[order], window[order]
                cuts = np.searchsorted(start, bounds)
                for first, a, b, (old, known) in zip(bounds[:-1], cuts[:-1], cuts[1:], before):
                    ranges = [(h["start"], h["end"]) for h in old]
                    if a < b:
                        ranges += zip((start[a:b] - first).tolist(), (start[a:b] - first + windows.length[window[a:b]]).tolist())
                        known = sorted({*known, *(windows.names[i] for i in np.unique(windows.item[window[a:b]]))})
                    hits.append(_merged(ranges))
                    items.append(known)
                n_words.append(np.diff(bounds))
            columns = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.concatenate(n_words) if n_words else [], pa.int64()),
                 pa.array(hits, batch.schema.field("hits").type), pa.array(items, batch.schema.field("items").type)],
                [*names, "n_words", "hits", "items"])

    return docs.mapInArrow(search, schema)


def _merged(ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1]["end"]:
            merged[-1]["end"] = max(end, merged[-1]["end"])
        else:
            merged.append({"start": start, "end": end})
    return merged


def covered_words(hits: str = "hits"):
    """Column: how many words the ranges cover."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, h: total + h["end"] - h["start"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", *, min_percent: int = 5) -> DataFrame:
    """``docs`` without those of whose words benchmark windows cover ``min_percent`` percent or more."""
    covered = covered_words("_hits")
    found = find_contamination(docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns}), benchmark, f"_own_{text_col}")
    return (found.withColumnRenamed("hits", "_hits")
            .where((covered == 0) | (100 * covered < min_percent * F.col("n_words")))
            .select(*(F.col(f"_own_{c}").alias(c) for c in docs.columns)))
