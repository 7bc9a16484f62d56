"""Best-fit packing: sequences are planned from the histogram of lengths, and documents take the planned slots."""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlake.llm.storage import write
from gridlake.llm.words import chunks

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Characters of distinct words whose ids a task remembers before it starts anew.
CACHE_CHARS = 4_000_000


class WordEncoder:
    """Ids of texts under a vocabulary that drops white space, so that a word's ids don't depend on its neighbours.

    Each distinct word is encoded once and then looked up. New words in common scripts are merged by tiktoken, which
    is several times as fast: a mark after each run of characters stands for the vocabulary's end of a word, and joins
    the last byte before any other merge. All other words, and those with special tokens, go through the tokenizer.
    """

    MARK, MARKS = "\x01", 256
    #: All but ASCII, Latin, Cyrillic, common punctuation, kana and Han, whose class and case libraries agree on.
    RARE = re.compile(r"[^ -~\u00a1-\u00b1\u00b4-\u00b8\u00ba\u00bb\u00bf-\u024f\u0400-\u0482\u048a-\u052f\u2010-\u2027\u2030-\u205e\u20ac"
                      r"\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]")
    #: How the vocabulary splits lower-cased text into runs; without rare characters, this is the same as its own rule.
    RUN = re.compile(r"'(?:[stmd]|re|ve|ll)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Byte-level vocabularies write each byte as a printable character, the others moved up from 256 in order.
        plain = [b for b in range(256) if chr(b) in ByteLevel.alphabet()]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        mark = self.MARK.encode()
        ranks, self.id_of = {}, np.zeros(self.MARKS + self.tokenizer.get_vocab_size() + 2, dtype="<u4")
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token in self.special:
                continue
            ended = token.endswith("</w>") and len(token) > 4
            data = bytes(map(byte_of.__getitem__, token[:-4] if ended else token)) + mark * ended
            rank = data[0] if ended and len(data) == 2 else self.MARKS + number
            ranks[data], self.id_of[rank] = rank, number
        self.space = len(self.id_of) - 1
        ranks |= {b" ": self.space, mark: self.space - 1}
        self.merges = tiktoken.Encoding("words", pat_str=f"[^ {self.MARK}]+{self.MARK}| ", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}
        self.chars = 0

    def encode(self, words: list[str]) -> dict[str, bytes]:
        text = " ".join(words)
        rare, special = set(self.RARE.findall(text)), [token for token in self.special if token in text]
        common = words
        if rare or special:
            common = [word for word in words if rare.isdisjoint(word) and not any(token in word for token in special)]
            text = " ".join(common)
        runs = self.RUN.sub(rf"\g<0>{self.MARK}", unicodedata.normalize("NFC", text).lower())
        ranks = np.array(self.merges.encode_ordinary(runs), dtype=np.int64)
        ends = 4 * np.flatnonzero(ranks == self.space)
        data, found = self.id_of[ranks].tobytes(), {}
        if common:
            found = {word: data[a:b] for word, a, b in zip(common, [0, *(ends + 4).tolist()], [*ends.tolist(), len(data)])}
        others = [] if common is words else [word for word in words if word not in found]
        for word, encoding in zip(others, self.tokenizer.encode_batch(others, add_special_tokens=False)):
            found[word] = np.array(encoding.ids, dtype="<u4").tobytes()
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        # Other white space stays within words; the vocabulary's own rules then split there.
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if self.chars > CACHE_CHARS:
            self.known, self.chars = {}, 0
        if new := list(set().union(*words).difference(self.known)):
            self.known |= self.encode(new)
            self.chars += sum(map(len, new))
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def plan_sequences(counts: Mapping[int, int], capacity: int = SEQUENCE_TOKENS) -> dict[int, np.ndarray]:
    """Where pieces of each length go: best fit decreasing, over counts of lengths instead of single pieces.

    For each length there are rows of: first rank, copies in one sequence, first sequence, offset of the first
    copy. Ranks from a row's first on fill its sequences one after the other. Sequences with equal contents are
    planned together, so the work depends on the number of lengths, not of pieces.
    """
    room = defaultdict(list)  # free tokens -> runs of sequences with that room: first sequence, how many
    slots, sequences = {}, 0
    for length in sorted(counts, reverse=True):
        left, rank, rows = counts[length], 0, []
        while left:
            free = next((r for r in range(length, capacity) if room[r]), capacity)
            # The sequence with least room stays the best one until no further copy fits.
            copies = free // length
            if free < capacity:
                first, many = room[free].pop()
            else:
                first, many = sequences, -(-left // copies)
                sequences += many
            full = min(many, left // copies)
            if full:
                rows.append((rank, copies, first, capacity - free))
                room[free - copies * length].append((first, full))
            rank, left = rank + full * copies, left - full * copies
            if full < many and left:  # fewer pieces are left than one more sequence could take
                rows.append((rank, left, first + full, capacity - free))
                room[free - left * length].append((first + full, 1))
                full, left = full + 1, 0
            if full < many:
                room[free].append((first + full, many - full))
        slots[length] = np.array(rows, dtype=np.int64)
    return slots


def take_slots(slots: np.ndarray, length: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with the given ranks among those of one length."""
    first, copies, sequence, offset = slots[np.searchsorted(slots[:, 0], ranks, side="right") - 1].T
    run, place = np.divmod(ranks - first, copies)
    return sequence + run, offset + place * length


def cut_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, with_ids: bool) -> DataFrame:
    """Each document's ids and END_ID, cut after every 2,048; stored with their number among equal lengths of a part.

    A part is one task's input; as the table is written, it stays as it is when later steps are repeated.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length int, ids_crc32 long, part int, number long" + ", ids binary" * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(vocabulary), TaskContext.get().partitionId()
        seen, end, step = [0] * (SEQUENCE_TOKENS + 1), np.array([END_ID], dtype="<u4").tobytes(), 4 * SEQUENCE_TOKENS
        for batch in batches:
            for begin, stop in chunks(batch.column(1).to_pylist()):
                some = batch.slice(begin, stop - begin)
                row, piece, lengths, numbers, data = [], [], [], [], []
                for i, ids in enumerate(encoder(some.column(1).to_pylist())):
                    ids += end
                    for number, at in enumerate(range(0, len(ids), step)):
                        data.append(ids[at:at + step])
                        row.append(i)
                        piece.append(number)
                        length = len(data[-1]) // 4
                        lengths.append(length)
                        numbers.append(seen[length])
                        seen[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(np.array(piece, dtype=np.int64) * SEQUENCE_TOKENS), pa.array(lengths, pa.int32()),
                     pa.array([zlib.crc32(d) for d in data], pa.int64()), pa.array([part] * len(row), pa.int32()),
                     pa.array(numbers, pa.int64()), *([pa.array(data, pa.binary())] if with_ids else [])],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "number", *(["ids"] if with_ids else [])])

    pieces = rows.mapInArrow(encode, schema)
    return docs.sparkSession.read.schema(pieces.schema).parquet(write(pieces, "pieces", compression="zstd"))


def pack_best_fit(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text", *,
                  with_ids: bool = True) -> DataFrame:
    """Pack documents into few sequences of at most 2,048 tokens, cutting only documents that are longer.

    Returns one row for each piece: ``id_col``, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of its ids as little-endian 32-bit numbers), sequence_id, offset (in the sequence) and, unless
    ``with_ids`` is false, ids. A document is its ids and END_ID, so null and empty texts are a single token. Rows
    with the same id, null included, are documents of their own; other columns are ignored, and a table without
    rows gives none.

    ``vocabulary`` is a tokenizer file that drops white space, by default word_bpe_49k.json in the folder that
    TOKENIZER_DIR names; executors must be able to read it.

    Only the histogram, at most 2,048 counts, is planned on the driver. A piece's rank among those of its length is
    its number within its part plus the counts of earlier parts; with it, the piece looks up its slot.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_pieces(docs, vocabulary, id_col, text_col, with_ids)
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    slots = plan_sequences(dict(counts.groupBy("length").agg(F.sum("n")).collect()))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(ranks), dtype=np.int64), np.empty(len(ranks), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
                if len(rows):
                    length = int(lengths[rows[0]])
                    sequence[rows], offset[rows] = take_slots(slots[length], length, ranks[rows])
            columns = [batch.column(name) for name in ("id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(offset), *([batch.column("ids")] if with_ids else [])],
                                             names)

    kind = pieces.schema["id"].dataType.simpleString()
    names = ["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["ids"] if with_ids else [])]
    placed = (pieces.join(before, ["length", "part"])
              .select("id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                      (F.col("before") + F.col("number")).alias("rank"), *(["ids"] if with_ids else []))
              .mapInArrow(place, f"id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
                          + ", ids binary" * with_ids))
    return placed.withColumnRenamed("id", id_col)
