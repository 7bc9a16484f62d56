import itertools
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridlake.llm.best_fit import SEQUENCE_TOKENS, WordEncoder, pack_best_fit, plan_sequences, take_slots

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(["word", "It's", "ÉCOLE", "e", "́", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "İΣ", "Σ ", "12,5",
                                      "<|endoftext|>", "漢字", "😀", "'S", "\r\n", "\x00"]) | st.text(max_size=3), max_size=12).map("".join))
def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer, encoder, text):
    for other in ("", "word Σ", "<|startoftext|>"):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder([text, other])] == [
            tokenizer.encode(part, add_special_tokens=False).ids for part in (text, other)]


def best_fit(lengths, capacity):
    """One piece after the other, into the fullest sequence that has room."""
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(free) if room >= length]
        if fitting:
            free[min(fitting, key=free.__getitem__)] -= length
        else:
            free.append(capacity - length)
    return sorted(free)


@settings(max_examples=200, deadline=None)
@given(lengths=st.lists(st.integers(1, 50), max_size=120))
def test_plan_equals_best_fit_of_single_pieces(lengths):
    counts = {length: lengths.count(length) for length in set(lengths)}
    used, taken = {}, set()
    for length, slots in plan_sequences(counts, 50).items():
        for sequence, offset in zip(*take_slots(slots, length, np.arange(counts[length]))):
            used[sequence] = used.get(sequence, 0) + length
            cells = {(sequence, at) for at in range(offset, offset + length)}
            assert not cells & taken
            taken |= cells
    assert all({at for s, at in taken if s == sequence} == set(range(size)) for sequence, size in used.items())
    assert sorted(50 - size for size in used.values()) == best_fit(lengths, 50)


def test_packing_is_a_round_trip_without_needless_cuts(spark, tokenizer):
    rows = [(i, f"Document {i} <|endoftext|> has\n\n wörds… " * (i % 40)) for i in range(10, 300)]
    rows += [(1, None), (2, ""), (None, "no id"), (4, "long text " * 9_000), (5, "é漢字 \x00 😀"), (6, "word " * 2047), (7, "word " * 2048)]
    docs = spark.createDataFrame([(i, text, "own", 0) for i, text in rows], "doc_id long, text string, offset string, piece int")
    documents, sequences = {}, {}
    for p in pack_best_fit(docs.repartition(5)).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert p.length == len(ids) and p.ids_crc32 == zlib.crc32(p.ids)
        documents.setdefault(p.doc_id, []).append((p.piece, p.start, ids))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(documents) == len(rows)
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sorted(documents[i]) == [(n, at, ids[at:at + SEQUENCE_TOKENS]) for n, at in enumerate(range(0, len(ids), SEQUENCE_TOKENS))]
    for own in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(own)))
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= SEQUENCE_TOKENS
    pieces = [len(ids) for own in documents.values() for *_, ids in own]
    assert len(sequences) == len(best_fit(pieces, SEQUENCE_TOKENS))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(3, "same"), (3, "same"), (None, None), (None, None)], "doc_id long, text string")
    packed = pack_best_fit(docs, with_ids=False).collect()
    assert [p.length for p in sorted(packed, key=lambda p: p.offset)] == [2, 2, 1, 1] and len({p.sequence_id for p in packed}) == 1
    assert pack_best_fit(docs.limit(0)).collect() == []
