"""Mixture-controlled packing: deficit round-robin over source queues fills every window to target proportions."""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.storage import stored, write

WINDOW_TOKENS = 2048
#: Windows after which the schedule repeats, and the tokens that a queue is served at least, if it has them.
FRAME_WINDOWS, QUANTUM = 128, 256
#: Sources that a mixture names and the largest others have queues of their own; the rest share the last one.
MAX_QUEUES = 1000
#: Groups of stretches that the shared queue is ordered by, so that no task sums up all of it.
SHARED_GROUPS = 4096
END_ID = 1
#: The vocabulary's special token, whose id follows all others. In a text, it stands for that id.
END_OF_TEXT = "<|endoftext|>"
#: How byte-level BPE vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@dataclass(frozen=True)
class Frame:
    """A schedule of whole windows, run ``repeats`` times from window ``first_window`` on.

    Each run takes quotas[q] tokens from queue q, of which served[q] were taken before the first. slices[q] has
    the columns: token within the quota, length, window, offset in the window.
    """

    first_window: int
    windows: int
    repeats: int
    quotas: list[int]
    served: list[int]
    slices: list[np.ndarray]


def _round_robin(quotas: np.ndarray, windows: int, window_tokens: int) -> list[np.ndarray]:
    """Fill windows by deficit: each window credits every queue with its share, and the queue with most credit is served.

    What a queue gets too much or too little in one window is carried to the next; after the last all is even.
    """
    credit, left, slices = np.zeros(len(quotas), dtype=np.int64), quotas.copy(), [[] for _ in quotas]
    for window in range(windows):
        credit += quotas
        offset = 0
        while offset < window_tokens and left.any():
            queue = int(np.argmax(np.where(left > 0, credit, np.iinfo(np.int64).min)))
            take = int(min(window_tokens - offset, left[queue], max(QUANTUM, credit[queue] // windows)))
            slices[queue].append((quotas[queue] - left[queue], take, window, offset))
            credit[queue] -= take * windows
            left[queue] -= take
            offset += take
    return [np.array(s, dtype=np.int64).reshape(-1, 4) for s in slices]


def plan_mixture(tokens: list[int], weights: list[float] | None = None, window_tokens: int = WINDOW_TOKENS) -> list[Frame]:
    """Frames that use up queues of the given sizes, in proportion to ``weights`` while they last.

    Without weights, every window gets the proportions of the whole. When a queue runs out, the others go on in
    their own proportions. Every window is full but the last.
    """
    left, served, frames, first = np.array(tokens, dtype=np.int64), np.zeros(len(tokens), dtype=np.int64), [], 0
    while left.any():
        total = int(left.sum())
        windows = min(FRAME_WINDOWS, -(-total // window_tokens))
        size = min(windows * window_tokens, total)
        share = np.where(left > 0, left if weights is None else np.maximum(weights, 1e-12), 0).astype(float)
        exact = size * share / share.sum()
        quotas = np.minimum(np.floor(exact).astype(np.int64), left)
        while short := size - int(quotas.sum()):  # hand out what rounding and small queues left over
            open_queues = np.flatnonzero(quotas < left)
            best = open_queues[np.argsort(quotas[open_queues] - exact[open_queues], kind="stable")]
            more = np.minimum(left[best] - quotas[best], max(1, short // len(best)))
            more = np.diff(np.minimum(np.cumsum(more), short), prepend=0)
            quotas[best] += more
        used = quotas > 0
        repeats = int((left[used] // quotas[used]).min())
        frames.append(Frame(first, windows, repeats, quotas.tolist(), served.tolist(), _round_robin(quotas, windows, window_tokens)))
        first += windows * repeats
        left, served = left - quotas * repeats, served + quotas * repeats
    return frames


def cut(frames: list[Frame], queue: int, start: int, end: int) -> np.ndarray:
    """Pieces of the tokens from start to end of a queue: token of the queue, length, window, offset."""
    pieces = []
    for frame in frames:
        quota, served, slices = frame.quotas[queue], frame.served[queue], frame.slices[queue]
        a, b = max(start - served, 0), min(end - served, quota * frame.repeats)
        if a >= b:
            continue
        first, last = ((x // quota) * len(slices) + np.searchsorted(slices[:, 0], x % quota, side="right") - 1 for x in (a, b - 1))
        run, i = np.divmod(np.arange(first, last + 1), len(slices))
        begin = run * quota + slices[i, 0]
        low, high = np.maximum(begin, a), np.minimum(begin + slices[i, 1], b)
        pieces.append(np.stack([low + served, high - low, frame.first_window + run * frame.windows + slices[i, 2],
                                slices[i, 3] + low - begin], axis=1))
    return np.concatenate(pieces)


def tokenize(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """id, source, part, start, n_tokens, ids: each text's ids and END_ID, as little-endian 32-bit numbers.

    start counts the tokens of the same source before the document in its part, which is one task's input.
    The table is written, so parts stay as they are when later steps are repeated.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part, totals = _encoding(vocabulary), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                piece = batch.slice(begin, 500)
                starts, counts, ids = [], [], []
                for source, text in zip(piece.column(1).to_pylist(), piece.column(2).to_pylist()):
                    tokens = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
                    tokens.append(END_ID)
                    starts.append(totals[source])
                    counts.append(len(tokens))
                    ids.append(np.frombuffer(array("I", tokens), dtype=np.uint32).astype("<u4", copy=False).tobytes())
                    totals[source] += len(tokens)
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), piece.column(1), pa.array([part] * len(ids), pa.int32()), pa.array(starts, pa.int64()),
                     pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["id", "source", "part", "start", "n_tokens", "ids"])

    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(encode, f"id {kind}, source string, part int, start long, n_tokens long, ids binary")
    return docs.sparkSession.read.schema(encoded.schema).parquet(write(encoded, "tokens", compression="zstd"))


def pack(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", *, mixture: Mapping[str, float] | None = None, with_ids: bool = True) -> DataFrame:
    """Pack documents into windows of 2,048 tokens whose sources keep target proportions.

    Returns one row for each piece of a document: ``id_col``, start (the document's ids before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset (in the sequence) and,
    unless ``with_ids`` is false, ids. Each document is its ids and END_ID; each id is in one piece. Sequences are
    full but the last, so there is no padding between them. Null texts are empty; null sources are one source.

    ``vocabulary`` is a file of BPE ranks, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR names; it must
    be readable on executors. ``mixture`` gives weights to sources; those it doesn't name weigh next to nothing
    and come last. By default every window has the proportions of the whole corpus. Sources beyond MAX_QUEUES share
    a queue in which stretches of about a window are mixed by a hash.

    Queues are never built: counts by source and part place each document in its source's queue, and a short
    repeating schedule tells where each stretch of a queue goes.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = tokenize(docs, vocabulary, id_col, text_col, source_col)
    own = max(MAX_QUEUES - 1, len(mixture or ()))
    named = F.col("source").isin([*mixture]) if mixture else F.lit(False)
    largest = tokens.groupBy("source").agg(F.sum("n_tokens").alias("n")).orderBy(named.desc(), F.desc("n"), "source").limit(own).collect()
    queues = {row.source: number for number, row in enumerate(largest)}
    rest = len(queues)
    number = docs.sparkSession.createDataFrame([*queues.items()] or [("", 0)], "source string, queue int")
    shared = F.col("queue") == rest
    tokens = (tokens.join(F.broadcast(number), "source", "left").withColumn("queue", F.coalesce("queue", F.lit(rest)))
              .withColumn("stretch", F.when(shared, F.floor(F.col("start") / WINDOW_TOKENS)).otherwise(0)))
    # Each queue is a row of groups, and each group a row of cells; positions are summed up at both levels.
    spread = F.xxhash64("source", "part", "stretch")
    cells = (tokens.groupBy("queue", "source", "part", "stretch").agg(F.sum("n_tokens").alias("n"), F.min("start").alias("begin"))
             .withColumn("group", F.when(shared, F.pmod(spread, F.lit(SHARED_GROUPS))).otherwise(F.col("part"))))
    earlier = Window.partitionBy("queue").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = cells.groupBy("queue", "group").agg(F.sum("n").alias("size")).select(
        "queue", "group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("group_before"))
    within = Window.partitionBy("queue", "group").orderBy(spread, "source", "part", "stretch").rowsBetween(Window.unboundedPreceding, -1)
    placed = stored(cells.withColumn("before", F.coalesce(F.sum("n").over(within), F.lit(0))).join(groups, ["queue", "group"])
                    .select("queue", "source", "part", "stretch", "n", (F.col("group_before") + F.col("before") - F.col("begin")).alias("shift")), "queues")
    sizes = dict(placed.groupBy("queue").agg(F.sum("n")).collect())  # one row a queue
    weights = None if mixture is None else [*(float(mixture.get(source, 0)) for source in queues), 0.0]
    frames = plan_mixture([sizes.get(queue, 0) for queue in range(rest + 1)], weights)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                piece = batch.slice(begin, 500)
                queue, first, count, ids = (piece.column(name).to_pylist() for name in ("queue", "first", "n_tokens", "ids"))
                found, data = [], []
                for q, start, n, own in zip(queue, first, count, ids):
                    cuts = cut(frames, q, start, start + n)
                    cuts[:, 0] -= start
                    found.append(cuts)
                    data += [own[4 * a:4 * (a + length)] for a, length in cuts[:, :2].tolist()]
                row = np.repeat(np.arange(len(found)), [len(cuts) for cuts in found])
                cuts = np.concatenate(found)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(row)), pa.array(cuts[:, 0]), pa.array(cuts[:, 1]),
                     pa.array([zlib.crc32(d) for d in data], pa.int64()), pa.array(np.array(count)[row]), pa.array(cuts[:, 2]),
                     pa.array(cuts[:, 3]), *([_lists(data)] if with_ids else [])], names)

    kind = tokens.schema["id"].dataType.simpleString()
    names = [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if with_ids else [])]
    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return (tokens.join(placed.select("source", "part", "stretch", "shift"), ["source", "part", "stretch"])
            .select("id", "queue", (F.col("shift") + F.col("start")).alias("first"), "n_tokens", "ids")
            .mapInArrow(place, schema + ", ids array<int>" * with_ids))


def _lists(data: list[bytes]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(d) // 4 for d in data)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(data), dtype="<i4")))
