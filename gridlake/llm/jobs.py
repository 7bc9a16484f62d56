"""Corpus jobs: each reads the tables of a data folder and returns one operator's decisions per document."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.best_fit import pack_best_fit
from gridlake.llm.conversation_trie import prefix_tree
from gridlake.llm.decontamination import covered_words, find_contamination
from gridlake.llm.exact_dedup import exact_duplicates
from gridlake.llm.line_dedup import drop_repeated_lines
from gridlake.llm.near_dedup import near_duplicates
from gridlake.llm.ordered import in_parts
from gridlake.llm.packing import pack
from gridlake.llm.personal_data import KINDS as PERSONAL_KINDS
from gridlake.llm.personal_data import find_personal_data
from gridlake.llm.quality import classify_quality
from gridlake.llm.secrets import KINDS as SECRET_KINDS
from gridlake.llm.secrets import scan_secrets
from gridlake.llm.sharding import assign_shards
from gridlake.llm.toxicity import fit_toxicity, score_toxicity
from gridlake.llm.whitening import fit_whitening, whiten
from gridlake.session import fresh_location, prepare


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents in 16 shards of nearly equal bytes; slot numbers a shard's rows from 0."""
    path = fresh_location(spark, "slot-map")
    return (assign_shards(table(spark, sf_dir, "documents"), 16, path)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("position").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Component of near-duplicates of each document."""
    return near_duplicates(table(spark, sf_dir, "documents"))


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of each document, with the digest of every text."""
    return exact_duplicates(table(spark, sf_dir, "documents"), digest_all=True)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines counted and dropped in each document, with the digest of what is left."""
    return (drop_repeated_lines(table(spark, sf_dir, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that benchmark windows cover; contaminated from a twentieth of its words on."""
    found = find_contamination(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"), keep=["doc_id"])
    n_hit = covered_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens."""
    return pack(table(spark, sf_dir, "documents"), with_ids=False)


def documents_in_few_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of all documents in as few sequences of 2,048 tokens as best fit finds; only longer documents are cut."""
    return pack_best_fit(table(spark, sf_dir, "documents"), with_ids=False)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of each document, its language's threshold, and whether the document is accepted."""
    return classify_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), keep=["doc_id", "lang"])


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _counts(spans: Column, kinds: tuple[str, ...]) -> list[Column]:
    names = F.transform(spans, lambda s: s["kind"])
    return [(F.size(names) - F.size(F.array_remove(names, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in each document: counts of the known formats, their digest, and all spans."""
    found = scan_secrets(table(spark, sf_dir, "documents"), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *_counts(F.col("secrets"), SECRET_KINDS), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("secrets")).alias("spans"))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts of the checked formats, their digest, and all spans."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    return found.select("doc_id", *_counts(F.col("checked"), PERSONAL_KINDS), F.sha2(_joined(F.col("checked")), 256).alias("base_sha256"),
                        _joined(F.concat("checked", "selected")).alias("spans"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document. A quarter of the ids is held out: their labels are never learned from."""
    docs, held_out = table(spark, sf_dir, "documents"), F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs, table(spark, sf_dir, "labels").where(~held_out))
    return (score_toxicity(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic_spans"))


def joined_digests(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """SHA-256 of each group's integers, ascending and joined by commas: the group's columns and sha256.

    Such a digest can only be taken from start to end. So integers are joined in parts first, and a task reads the
    parts of a group one after the other, without ever holding them all.
    """
    numbers = F.transform(F.array_sort(F.collect_list(value)), lambda v: v.cast("string"))
    parts = in_parts(rows.select(*group, value), [*group, value], "digests").groupBy(*group, "part").agg(F.array_join(numbers, ",").alias("joined"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, so_far = None, None
        for batch in batches:
            keys, joined = list(zip(*(batch.column(name).to_pylist() for name in group))), batch.column("joined").to_pylist()
            done = []
            for own, text in zip(keys, joined):
                if own == key:
                    so_far.update(b",")
                else:
                    if so_far is not None:
                        done.append((*key, so_far.hexdigest()))
                    key, so_far = own, hashlib.sha256()
                so_far.update(text.encode())
            yield rows_of(done)
        yield rows_of([] if so_far is None else [(*key, so_far.hexdigest())])

    def rows_of(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * (len(group) + 1)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.string())], [*group, "sha256"])

    return (parts.repartition(*group).sortWithinPartitions(*group, "part")
            .mapInArrow(digest, ", ".join(f"{name} long" for name in group) + ", sha256 string"))


def shared_conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix tree of conversations, with a digest of those that end at each."""
    tree = prefix_tree(turns, conversations)
    ends = joined_digests(tree.ends, ["node_conv_id", "depth"], "conv_id").withColumnRenamed("node_conv_id", "conv_id")
    return tree.nodes.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding, whose entries are first rounded down to a 64th.

    Embeddings that are null or hold null or non-finite entries are left out.
    """
    entry, bound = F.col("embedding"), 2.0 ** 52
    whole = F.transform(entry, lambda c: F.floor(F.greatest(F.least(64 * c.cast("double"), F.lit(bound)), F.lit(-bound))) + 1_000_000)
    finite = F.forall(entry, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = table(spark, sf_dir, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    fitted = fit_whitening(rows, components=16)
    shares = F.array(*(F.lit(float(e / fitted.total) if fitted.total else None) for e in fitted.eigenvalues)).cast("array<double>")
    return whiten(rows, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(fitted.identity_error).alias("identity_error"))
