"""Near-duplicate detection: b-bit MinHash signatures, a multi-index Hamming join, and a check on full sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm import bitmaps
from gridlake.llm.components import connected_components
from gridlake.llm.storage import stored
from gridlake.llm.words import WordHasher, chunks, mix, run_hashes

SHINGLE_WORDS = 5
#: A signature has 8 chunks of 6 symbols; each symbol keeps 16 bits of one minimum.
CHUNKS, CHUNK_SYMBOLS = 8, 6
#: Shingles that one task compares at a time.
BLOCK_SHINGLES = 500_000

_SEEDS = mix(np.arange(1, 2 * CHUNKS * CHUNK_SYMBOLS + 1, dtype=np.uint64))
_WEIGHTS = mix(np.arange(1001, 1001 + CHUNK_SYMBOLS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[str | None], hasher: WordHasher) -> list[np.ndarray]:
    """Each text's distinct shingles of five words, as sorted 64-bit hashes.

    A text of fewer words is one shingle; without words its set is empty.
    """
    sets = []
    for begin, end in chunks(texts):
        words, bounds = hasher(texts[begin:end])
        runs = run_hashes(words, SHINGLE_WORDS)
        for first, last in zip(bounds[:-1], bounds[1:]):
            own = runs[first:last - SHINGLE_WORDS + 1] if last - first >= SHINGLE_WORDS else run_hashes(
                words[first:last], last - first) if last > first else runs[:0]
            sets.append(np.unique(own))
    return sets


def index_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Keys under which similar sets meet: 48 for each set, none of which may be empty.

    A symbol differs between two sets with probability 1 - similarity. Signatures that differ in at most 15
    of 48 symbols have, by pigeonhole, a chunk with at most one differing symbol. So each chunk gives one key
    for each symbol that might differ, hashed from its other five: such a pair always shares a key. At a
    similarity of 0.85 a pair shares none with a probability of about 6 in a million, at 0.8 of 2 in 10,000.
    """
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    symbols = np.stack([mix(np.minimum.reduceat((flat ^ a) * (b | np.uint64(1)), starts)) >> np.uint64(48)
                        for a, b in _SEEDS.reshape(-1, 2)], axis=1).reshape(-1, CHUNKS, CHUNK_SYMBOLS)
    weighted = (symbols + np.uint64(1)) * _WEIGHTS
    keys = weighted.sum(axis=2, dtype=np.uint64)[:, :, None] - weighted
    return mix(keys + np.arange(CHUNKS * CHUNK_SYMBOLS, dtype=np.uint64).reshape(CHUNKS, -1) * _WEIGHTS[0]).reshape(len(sets), -1)


def _signatures(docs: DataFrame) -> DataFrame:
    """id, n_shingles, the set's 128-bit hash in two halves, and its index keys."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(b" \t\n\x0b\x0c\r")
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for begin, end in chunks(texts):
                sets = shingle_sets(texts[begin:end], hasher)
                sizes = np.array([len(s) for s in sets])
                keys = np.zeros((len(sets), CHUNKS * CHUNK_SYMBOLS), dtype=np.uint64)
                if sizes.any():
                    keys[sizes > 0] = index_keys([s for s in sets if len(s)])
                halves = [np.array([f(s) for s in sets], dtype=np.uint64).view(np.int64) for f in
                          (lambda s: s.sum(dtype=np.uint64), lambda s: mix(s ^ _SEEDS[0]).sum(dtype=np.uint64))]
                width = keys.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * width),
                                                 pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(sizes), *map(pa.array, halves), lists],
                                                 ["id", "n_shingles", "set_a", "set_b", "keys"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {kind}, n_shingles long, set_a long, set_b long, keys array<long>")


def similar_pairs(sets: list[np.ndarray], percent: int, left: int | None = None) -> list[tuple[int, int]]:
    """Pairs of sets whose intersection is at least ``percent`` of their union, enough to connect all such pairs.

    Shared shingles are counted through an inverted list, not pair by pair. With ``left``, only pairs between
    the first ``left`` sets and the rest are looked for.
    """
    sizes = np.array([len(s) for s in sets])
    owners, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    order = np.argsort(flat, kind="stable")
    flat, owners = flat[order], owners[order]
    root, pairs = np.arange(len(sets)), []
    for i in range(len(sets) - 1 if left is None else left):
        begin, end = np.searchsorted(flat, sets[i]), np.searchsorted(flat, sets[i], side="right")
        lengths = end - begin
        places = np.repeat(end - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owners[places], minlength=len(sets))
        first = i + 1 if left is None else left
        linked = first + np.flatnonzero((100 + percent) * shared[first:] >= percent * (sizes[i] + sizes[first:]))
        for j in linked:
            if root[i] != root[j]:
                pairs.append((i, int(j)))
                root[root == root[j]] = root[i]
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 85) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id, kept.

    Words are split at ASCII blanks and compared with A-Z in lower case. Two documents are linked when their
    sets of five-word shingles have an intersection of at least ``percent`` (80 or more) percent of their
    union. component_id is the smallest id that links lead to; that document is kept. Texts without words
    link with nothing. Rows without an id link with nothing and stay; their component_id is null.

    1. Documents of equal sets are represented by their smallest id.
    2. Each set is indexed under keys that any similar set shares with it (``index_keys``). Sets that meet
       under a key, directly or through others, form a class: no link leaves it.
    3. Each class is compared on full sets. Large classes are cut into blocks and compared block against
       block, in tasks of their own, so no class is too large; only links that connect are returned.
    4. Connected components of these links.
    """
    text = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(text), "signatures")
    sets = (signed.where("n_shingles > 0 AND id IS NOT NULL").groupBy("set_a", "set_b")
            .agg(F.min("id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys")))
    keyed = sets.select("first_id", F.explode("keys").alias("key"))
    meeting = keyed.groupBy("key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).where("hub <> last")
    classes = connected_components(keyed.join(meeting, "key").select(F.col("first_id").alias("a"), F.col("hub").alias("b")))
    sized = stored(classes.join(signed.select("id", "n_shingles"), classes.node == F.col("id"))
                   .select("id", "component", "n_shingles"), "classes")
    blocks = (sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # A document of block i goes to the comparisons (i, j) and (j, i) with every block j, the smaller number first.
    members = (sized.join(blocks, "component").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("id", "component", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))

    def link(table: pa.Table) -> pa.Table:
        ids, texts = table.column("id").to_pylist(), table.column("text").to_pylist()
        order = np.argsort(table.column("block").to_numpy(), kind="stable")
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        found = shingle_sets([texts[i] for i in order], WordHasher(b" \t\n\x0b\x0c\r"))
        left = None if low == high else int((table.column("block").to_numpy() == low).sum())
        pairs = similar_pairs(found, percent, left)
        return pa.table({"a": pa.array([ids[order[i]] for i, _ in pairs], table.schema.field("id").type),
                         "b": pa.array([ids[order[j]] for _, j in pairs], table.schema.field("id").type)})

    kind = text.schema["id"].dataType.simpleString()
    compared, _ = bitmaps.split_by_members(text, F.col("id"), sized, F.col("id"))
    links = compared.join(members, "id").groupBy("component", "low", "high").applyInArrow(link, f"a {kind}, b {kind}")
    found = connected_components(links)
    represented = (sets.select("set_a", "set_b", "first_id").join(found, F.col("first_id") == F.col("node"), "left")
                   .select("set_a", "set_b", F.coalesce("component", "first_id").alias("smallest")))
    # Texts without words join on nothing; a null key would gather them in one task.
    alone = signed.where("n_shingles = 0 OR id IS NULL").withColumn("smallest", F.col("id"))
    return (signed.where("n_shingles > 0 AND id IS NOT NULL").join(represented, ["set_a", "set_b"])
            .select("id", "n_shingles", "smallest").union(alone.select("id", "n_shingles", "smallest"))
            .select(F.col("id").alias(id_col), "n_shingles", F.col("smallest").alias("component_id"),
                    F.col("id").eqNullSafe(F.col("smallest")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 85) -> DataFrame:
    """``docs`` with one document of each component, all columns as they were."""
    dropped = near_duplicates(docs, id_col, text_col, percent=percent).where(~F.col("kept"))
    ids = stored(dropped.select(F.col(id_col).alias("_dropped")), "near-copies")
    return bitmaps.drop_members(docs, F.col(id_col), ids, F.col("_dropped"), F.col(id_col) == F.col("_dropped"))
