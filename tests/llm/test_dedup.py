import hashlib

import pytest
from pyspark.sql import functions as F

from gridlake.llm import bitmaps
from gridlake.llm.components import connected_components
from gridlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from gridlake.llm.line_dedup import LineIndex, drop_repeated_lines
from gridlake.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, count long, kept string, id string"


def table(spark, rows):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "own", "x") for i, text in rows], SCHEMA)


def test_exact_duplicates(spark):
    rows = [(1, "same text"), (2, "same text"), (3, None), (4, ""), (5, "Same text"), (6, "x" * 300 + "a"), (7, "x" * 300 + "b"),
            (8, "lone"), (8, "lone"), (None, "same text"), (None, "odd")]
    docs = table(spark, rows)
    got = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == [(0, 0, 1, True), (0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True), (3, 4, 2, False), (4, 4, 2, True),
                   (5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True), (8, 8, 2, True), (8, 8, 2, True)]
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [
        (0, "odd"), (2, "same text"), (4, ""), (5, "Same text"), (6, rows[5][1]), (7, rows[6][1]), (8, "lone")]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_full_hash_is_only_taken_where_a_twin_is_possible(spark):
    digests = {r.doc_id: r.text_sha256 for r in exact_duplicates(table(spark, [(1, "aaaa"), (2, "bbbb"), (3, "bbbb")])).collect()}
    assert digests == {1: None, 2: hashlib.sha256(b"bbbb").hexdigest(), 3: hashlib.sha256(b"bbbb").hexdigest()}


def test_near_duplicates_match_all_pairs(spark):
    base = [f"w{i}" for i in range(200)]

    def edited(*places):
        return " ".join("other" if i in places else w for i, w in enumerate(base))

    rows = [(5, edited()), (3, edited(10)), (9, edited(10, 100)), (4, edited(10, 50, 100, 150)), (7, edited().upper()),
            (8, "a b"), (6, "A  b\n"), (2, "a b c"), (1, None), (0, ""), (10, " \t"), (None, edited())]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
            for i, text in rows if i is not None for w in [(text or "").lower().split()]}
    smallest = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    docs = table(spark, rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got.pop(None) == (196, None, True)
    assert got == {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in sets}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 1 + len(set(smallest.values()))


def test_large_classes_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("gridlake.llm.near_dedup.BLOCK_SHINGLES", 400)
    text = [f"w{i}" for i in range(100)]
    docs = table(spark, [(i, " ".join([*text[:i], "edit", *text[i + 1:]])) for i in range(0, 100, 4)])
    assert near_duplicates(docs).select("component_id").distinct().count() == 1


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("(id * 37) % 60 as a", "((id + 1) * 37) % 60 as b")
    got = connected_components(chain.union(spark.sql("SELECT 100L, 101L UNION ALL SELECT 101L, 101L"))).collect()
    assert {r.node: r.component for r in got} == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}
    assert len(got) == 62


@pytest.mark.parametrize("batches", [1, 3])
def test_repeated_lines_stay_in_the_smallest_id(spark, batches):
    rows = [(4, "Long enough line\nshort\nonly here, once"), (2, "  long ENOUGH line\r\nshort\nlong enough line"), (3, None),
            (9, "LONG ENOUGH LINE"), (5, ""), (6, "ÄÖÜ long line"), (7, "äöü long line"), (None, "long enough line\nnew and long enough")]
    docs = table(spark, rows)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, batches=batches).collect()}
    assert got == {4: ("short\nonly here, once", 3, 1), 2: (rows[1][1], 3, 0), 3: ("", 1, 0), 9: ("", 1, 1), 5: ("", 1, 0),
                   6: (rows[5][1], 1, 0), 7: (rows[6][1], 1, 0), None: ("new and long enough", 2, 1)}


def test_line_runs_are_compacted_without_repeats(spark):
    index = LineIndex(spark, fan_out=2)
    for i in range(5):
        index.add(table(spark, [(i, f"a line that all share\nline number {i} of many")]))
    assert [len(level) for level in index.levels] == [1, 0, 1]
    assert index.lines().count() == 6 == index.lines().select("line").distinct().count()
    later = LineIndex(spark, index.levels).strip(table(spark, [(9, "a line that all share\nand one that is new")]))
    assert later.select("text").first()[0] == "and one that is new"
    assert drop_repeated_lines(table(spark, [(1, "x")]).where(F.lit(False))).count() == 0


def test_members_are_dropped_with_a_crowded_bitmap(spark):
    rows = spark.createDataFrame([(i if i else None, f"text {i}") for i in range(200)], "id long, text string")
    members = rows.where("id IS NULL OR id % 3 = 0").select(F.col("id").alias("member"))
    for bits in (8, 1 << 26):
        maybe, other = bitmaps.split_by_members(rows, F.col("id"), members, F.col("member"), bits)
        assert maybe.count() + other.count() == 200
        assert other.where("id IS NULL OR id % 3 = 0").isEmpty()
    left = bitmaps.drop_members(rows, F.col("id"), members, F.col("member"), F.col("id").eqNullSafe(F.col("member")))
    assert sorted(r.id for r in left.collect()) == [i for i in range(1, 200) if i % 3]
