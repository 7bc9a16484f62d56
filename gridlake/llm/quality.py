"""Quality classifier: perplexity under a modified Kneser-Ney character model of trusted text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm import bitmaps
from gridlake.llm.storage import stored
from gridlake.llm.words import chunks, mix

#: Characters in the longest runs that are counted: the last one and its context.
ORDER = 5
#: Characters of the documents that are looked up together, so that a run they share is joined once.
BATCH_CHARS = 1 << 24
#: Share of trusted documents, in percent, that is kept out of the counts and sets the thresholds.
HELD_OUT_PERCENT = 50
#: Thresholds are off by at most one in so many of the ranked perplexities, which bounds what a task keeps of them.
RANK_ACCURACY = 10_000
#: Entries of the model in one shard, on average; no more of them are packed into one row.
SHARD_RUNS = 1 << 16

_CHARACTER = (1 << 21) - 1
_PRIME = 1_000_003
_KNOWN = np.dtype([("key", np.int64), ("value", np.float32), ("rest", np.float32)])


def _keys(characters: Sequence[np.ndarray], n: int) -> np.ndarray:
    """Hash of each of n runs, given their first characters, second characters and so on; 0 for empty runs."""
    total = np.zeros(n, dtype=np.uint64)
    for column in characters:
        total = total * np.uint64(0x9E3779B97F4A7C15) + column
    return mix(total + np.uint64(len(characters))).view(np.int64)


def _run_keys(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Characters of all texts, where the run of ORDER characters ending at each one begins, its key, and where texts begin.

    Line ends stand before each text, so every character ends a run; runs don't cross texts.
    """
    before = "\n" * (ORDER - 1)
    data = np.frombuffer("".join(before + (text or "") for text in texts).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.array([len(text or "") for text in texts], dtype=np.int64)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    at = np.arange(bounds[-1]) + np.repeat(np.arange(len(texts)) * (ORDER - 1), lengths)
    n = max(0, len(data) - ORDER + 1)
    return data, at, _keys([data[i:n + i] for i in range(ORDER)], n)[at], bounds


def _runs(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ORDER characters, one row each, and how often each occurs."""
    data, at, keys, _ = _run_keys(texts)
    number = pa.array(keys).dictionary_encode().indices.to_numpy()
    first = np.zeros(number.max(initial=-1) + 1, dtype=np.int64)
    first[number] = at
    return data[first[:, None] + np.arange(ORDER)], np.bincount(number, minlength=len(first))


def _parts(runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the last 1, 2, ... ORDER characters of each run, and of the same without the last one.

    The latter are inverted, as the same characters are counted apart as a run and as a context.
    """
    for begin in range(ORDER - 1, -1, -1):
        yield _keys(runs.T[begin:], len(runs)), ~_keys(runs.T[begin:-1], len(runs))


def _joined(characters: Sequence[np.ndarray], n: int) -> np.ndarray:
    """Up to three characters of each of n runs as one number, 21 bits each."""
    total = np.zeros(n, dtype=np.int64)
    for column in characters:
        total = total << 21 | column.astype(np.int64)
    return total


def _count(texts: DataFrame) -> DataFrame:
    """Counts n of all runs of all lengths: length, high, low, n. low joins the last two characters, high those before.

    Below the highest order a run counts once for each character seen before it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for begin, end in chunks(texts):
                runs, n = _runs(texts[begin:end])
                yield pa.RecordBatch.from_arrays([pa.array(_joined(part, len(runs))) for part in (runs.T[:-2], runs.T[-2:])] + [pa.array(n)], ["high", "low", "n"])

    counts = stored(texts.mapInArrow(count, "high long, low long, n long").groupBy("high", "low").agg(F.sum("n").alias("n")), "run-counts")
    result = counts.select(F.lit(ORDER).alias("length"), "high", "low", "n")
    for length in range(ORDER - 1, 0, -1):
        high, low = (1 << 21 * max(0, length - 2)) - 1, (1 << 21 * min(2, length)) - 1
        counts = counts.groupBy(F.col("high").bitwiseAND(F.lit(high)).alias("high"), F.col("low").bitwiseAND(F.lit(low)).alias("low")).agg(F.count("*").alias("n"))
        result = result.unionByName(counts.select(F.lit(length).alias("length"), "high", "low", "n"))
    return stored(result, "character-runs")


def _packed(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed value, which takes about two thirds of what a shuffle makes of them."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def _packed_runs(runs: np.ndarray, **more: np.ndarray) -> bytes:
    """Runs that are sorted by their characters, which makes them small, with further columns."""
    return _packed(pa.RecordBatch.from_pydict({str(i): column for i, column in enumerate(runs.T)} | more))


def _unpacked_runs(rows: pa.Table) -> np.ndarray:
    return np.stack([rows.column(str(i)).to_numpy() for i in range(ORDER)], axis=1)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Logarithm of the probability of each run that a batch of documents asks for.

    Rows come by shard, first the model's, then those that ask; only the model's part of one shard is held.
    """
    shard, parts, known = None, [], None
    for batch in batches:
        asking, found = [], []
        for own, who, unseen, data in zip(*(batch.column(name).to_pylist() for name in ("shard", "asking", "unseen", "data"))):
            if own != shard:
                shard, parts, known = own, [], None
            if who < 0:
                parts.append(np.frombuffer(data, dtype=_KNOWN))
                continue
            if known is None:
                # A last row of zeros stands for all runs that the model doesn't hold.
                known = np.concatenate([*parts, np.zeros(1, dtype=_KNOWN)])
                known["key"][-1] = np.iinfo(np.int64).max
                known, parts = known[np.argsort(known["key"], kind="stable")], []
                keys, value, rest = (np.ascontiguousarray(known[name]) for name in ("key", "value", "rest"))

            def find(wanted: np.ndarray) -> np.ndarray:
                at = np.searchsorted(keys, wanted)
                return np.where(keys[at] == wanted, at, len(keys) - 1)

            runs = _unpacked_runs(_unpacked(data))
            p = np.full(len(runs), unseen)
            for key, context in _parts(runs):
                at = find(context)
                total = value[at].astype(np.float64)
                p = np.where(total > 0, (value[find(key)] + rest[at] * p) / np.maximum(total, 1), p)
            asking.append(who)
            found.append(_packed_runs(runs, log=np.log(p).astype(np.float32)))
        yield pa.RecordBatch.from_arrays([pa.array(asking, pa.int64()), pa.array(found, pa.binary())], ["answered", "data"])


class QualityModel:
    """Character model of trusted text: what is known of runs of up to ORDER characters, which grows with the text.

    ``shards`` holds it in packed rows (shard, data) of entries: for a run its discounted count, and for a context
    the counts of its runs with what was discounted from them. A shard has all longer runs with the same two characters
    before the last one, and all runs of one or two. ``unseen`` is the probability of a character never counted.
    """

    def __init__(self, shards: DataFrame, n_shards: int, unseen: float):
        self.shards, self.n_shards, self.unseen = shards, n_shards, unseen

    @classmethod
    def fit(cls, texts: DataFrame) -> QualityModel:
        """Count the characters in all documents of ``texts`` (one column).

        Counts of 1, 2, and 3 or more are discounted by amounts that follow from how many counts are 1 to 4.
        """
        runs = _count(texts)
        counts = {row.length: row for row in runs.groupBy("length").agg(
            F.count("*").alias("all"), *(F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4))).collect()}
        cut = F.lit(0.0)
        for length, row in counts.items():
            n = [max(1, row[f"n{k}"]) for k in (1, 2, 3, 4)]
            y = n[0] / (n[0] + 2 * n[1])
            one, two, more = (min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))
            cut = F.when(F.col("length") == length, F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)).otherwise(cut)
        # The context of a run is what stands before its last character.
        before = (F.shiftright("high", 21), F.shiftright("low", 21).bitwiseOR(F.shiftleft(F.col("high").bitwiseAND(F.lit(_CHARACTER)), 21)))
        n_shards = max(sum(row["all"] for row in counts.values()) // SHARD_RUNS + 1, texts.sparkSession.sparkContext.defaultParallelism)
        # All that is known of a run of three or more lies in the shard of the two characters before its last one.
        runs = runs.select("length", "high", "low", "n", cut.alias("cut"), before[0].alias("context_high"), before[1].alias("context_low"),
                           F.when(F.col("length") > 2, before[1] % _PRIME % n_shards).alias("shard"))
        gains = runs.select("shard", "length", "high", "low", (F.col("n") - F.col("cut")).alias("value"), F.lit(0.0).alias("rest"))
        contexts = (runs.groupBy("shard", (-F.col("length")).alias("length"), F.col("context_high").alias("high"), F.col("context_low").alias("low"))
                    .agg(F.sum("n").cast("double").alias("value"), F.sum("cut").alias("rest")))
        every = F.sequence(F.lit(0), F.lit(n_shards - 1)).cast("array<long>")
        shard = F.explode(F.when(F.col("shard").isNull(), every).otherwise(F.array("shard")))

        def pack(group: pa.Table) -> pa.Table:
            length, high, low = (group.column(name).to_numpy() for name in ("length", "high", "low"))
            known = np.empty(len(group), dtype=_KNOWN)
            known["value"], known["rest"] = group.column("value").to_numpy(), group.column("rest").to_numpy()
            characters = [(part >> shift & _CHARACTER).astype(np.uint64) for part, shift in ((high, 42), (high, 21), (high, 0), (low, 21), (low, 0))]
            for own in np.unique(length):  # negative for the contexts of runs of that length
                rows, size = length == own, own if own > 0 else -own - 1
                keys = _keys([column[rows] for column in characters[ORDER - size:]], np.count_nonzero(rows))
                known["key"][rows] = keys if own > 0 else ~keys
            parts = [known[i:i + SHARD_RUNS].tobytes() for i in range(0, len(known), SHARD_RUNS)]
            return pa.table({"shard": pa.array([group.column("shard")[0].as_py()] * len(parts), pa.int64()), "data": pa.array(parts, pa.binary())})

        shards = (gains.unionByName(contexts).select(shard.alias("shard"), "length", "high", "low", "value", "rest")
                  .groupBy("shard").applyInArrow(pack, "shard long, data binary"))
        return cls(stored(shards, "character-model"), n_shards, 1 / (1 + (counts[1]["all"] if counts else 0)))

    def score(self, docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
        """``docs`` with perplexity per character; null for a text without characters. ``keep`` names the columns to return.

        Documents are dealt into batches, in packed form. Each batch asks the model's shards for its distinct runs,
        and the answers meet the batch again. ``docs`` must give its rows in the same order when a lost task is
        repeated, as stored tables do.
        """
        kept = [c for c in (docs.columns if keep is None else keep) if c != "perplexity"]
        body, unseen, n_shards = text_col if text_col in kept else "_text", self.unseen, self.n_shards
        chars = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
        n_batches = max(chars // BATCH_CHARS + 1, docs.sparkSession.sparkContext.defaultParallelism)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = TaskContext.get().partitionId()
            for batch in batches:
                for begin, end in chunks(batch.column(body).to_pylist()):
                    yield pa.RecordBatch.from_arrays([pa.array([number % n_batches], pa.int64()), pa.array([_packed(batch.slice(begin, end - begin))], pa.binary())],
                                                     ["_batch", "_rows"])
                    number += 1

        def ask(group: pa.Table) -> pa.Table:
            runs = np.zeros((0, ORDER), dtype=np.uint32)
            for data in group.column("_rows"):
                runs = np.concatenate([runs, _runs(_unpacked(data.as_py()).column(body).to_pylist())[0]])
                runs = runs[np.unique(_keys(runs.T, len(runs)), return_index=True)[1]]
            shard = _joined(runs.T[-3:-1], len(runs)) % _PRIME % n_shards
            order = np.lexsort((*runs.T[::-1], shard))
            shards, first = np.unique(shard[order], return_index=True)
            parts = [_packed_runs(runs[own]) for own in np.split(order, first[1:])] if len(runs) else []
            return pa.table({"shard": pa.array(shards, pa.int64()), "asking": pa.array([group.column("_batch")[0].as_py()] * len(parts), pa.int64()),
                             "data": pa.array(parts, pa.binary())})

        def score(group: pa.Table, answers: pa.Table) -> pa.Table:
            keys, logs, scored = [np.zeros(0, dtype=np.int64)], [np.zeros(0)], []
            for data in answers.column("data"):
                found = _unpacked(data.as_py())
                runs = _unpacked_runs(found)
                keys.append(_keys(runs.T, len(runs)))
                logs.append(found.column("log").to_numpy())
            keys, logs = pa.array(np.concatenate(keys)), np.concatenate(logs)
            for data in group.column("_rows"):
                rows = _unpacked(data.as_py())
                _, _, wanted, bounds = _run_keys(rows.column(body).to_pylist())
                found = logs[pc.index_in(pa.array(wanted), value_set=keys).to_numpy()] if len(wanted) else np.zeros(0)
                sums = np.diff(np.concatenate([[0.0], np.cumsum(found)])[bounds])
                # Rounded, so that a text at its language's threshold is never above it by the order of a sum.
                perplexity = [round(float(np.exp(-s / n)), 6) if n else None for s, n in zip(sums, np.diff(bounds))]
                scored.append(rows.select(kept).append_column("perplexity", pa.array(perplexity, pa.float64())))
            return pa.concat_tables(scored)

        columns = docs.select(*kept, *([F.col(text_col).alias(body)] if body not in kept else []))
        dealt = columns.mapInArrow(deal, "_batch long, _rows binary").repartition(n_batches, "_batch")
        asked = dealt.groupBy("_batch").applyInArrow(ask, "shard long, asking long, data binary")
        rows = self.shards.withColumn("asking", F.lit(-1).cast("long")).unionByName(asked).withColumn("unseen", F.lit(unseen))
        answers = rows.repartition(n_shards, "shard").sortWithinPartitions("shard", "asking").mapInArrow(_answer, "answered long, data binary")
        schema = docs.select(*kept).withColumn("perplexity", F.lit(None).cast("double")).schema
        return dealt.groupBy("_batch").cogroup(answers.groupBy("answered")).applyInArrow(score, schema)


def classify_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *,
                     quantile: float = 0.99, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with perplexity, threshold and accepted.

    ``labels`` (``id_col``, quality) marks trusted documents by quality 1. A character model is counted on half
    of them; the others give each language its threshold, the ``quantile`` of their perplexities.
    A language without such documents, or null, takes the quantile over all. Documents above the threshold are
    not accepted. Texts without characters have no perplexity and are accepted, as is everything if no trusted
    text exists. The three new columns replace any of the same name; ``keep`` names the columns to return.
    """
    ids = labels.where("quality = 1").select(F.col(id_col).cast(docs.schema[id_col].dataType).alias("_trusted")).distinct()
    labelled, _ = bitmaps.split_by_members(docs, F.col(id_col), ids, F.col("_trusted"))
    trusted = stored(labelled.join(ids, F.col(id_col) == F.col("_trusted")).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        (F.pmod(F.xxhash64(id_col), F.lit(100)) < HELD_OUT_PERCENT).alias("held_out")), "trusted-text")
    model = QualityModel.fit(trusted.where("NOT held_out").select("text"))
    held_out = stored(model.score(trusted.where("held_out"), keep=["lang"]), "trusted-perplexity")
    threshold = F.percentile_approx("perplexity", quantile, RANK_ACCURACY).alias("threshold")
    limits = held_out.groupBy(F.col("lang").alias("_limit_lang")).agg(threshold)
    overall = held_out.agg(threshold).first()[0]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("perplexity", "threshold", "accepted")]
    scored = model.score(docs.withColumn("_lang", F.col(lang_col)), text_col, [*kept, "_lang"])
    limit = F.coalesce("threshold", F.lit(overall).cast("double"))
    return (scored.join(limits, F.col("_lang") == F.col("_limit_lang"), "left")
            .select(*kept, "perplexity", limit.alias("threshold"), F.coalesce(F.col("perplexity") <= limit, F.lit(True)).alias("accepted")))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Accepted documents, all columns as they were."""
    renamed = docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns})
    found = classify_quality(renamed, labels.select(F.col(id_col).alias(f"_own_{id_col}"), "quality"), f"_own_{id_col}",
                             f"_own_{text_col}", f"_own_{lang_col}", keep=renamed.columns)
    return found.where("accepted").select(*(F.col(f"_own_{c}").alias(c) for c in docs.columns))
