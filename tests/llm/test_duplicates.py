"""Near-duplicate texts, lines and components against brute force, on texts made up here."""

import random

import pyarrow as pa
import pytest

from flightlake.llm import line_dedup, near_documents
from flightlake.llm.components import connected_components
from flightlake.llm.line_dedup import dedup_lines, first_lines
from flightlake.llm.near_documents import near_duplicates, one_of_each
from flightlake.session import stage
from tests.llm.brute import grouped, shingles

ODD = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "A b\tc\nd", "é ß   x 😀"]


def _copies(rng: random.Random, groups: int, copies: int, length: int) -> list[str]:
    vocabulary = [f"w{k}" for k in range(400)]
    out = []
    for _ in range(groups):
        base = [rng.choice(vocabulary) for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randrange(6)):
                own[rng.randrange(length)] = rng.choice(vocabulary)
            out.append(" ".join(own))
    return out


@pytest.mark.parametrize("words", [4, 5])
def test_near_duplicates_equal_brute_force(spark, words):
    texts = ODD + _copies(random.Random(words), 12, 8, 90) + ["x " * 9000]
    rows = [(k, t, "extra") for k, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), words).collect()
    sets = {k: shingles(t, words) for k, t, _ in rows}
    want = grouped(sets)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(k, len(sets[k]), want[k], want[k] == k) for k in sets}


def test_cut_neighbourhoods_and_long_lists_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_documents, "BLOCK_ROWS", 7)
    texts = _copies(random.Random(3), 2, 60, 90)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = grouped({k: shingles(t, 5) for k, t in enumerate(texts)})
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == want
    monkeypatch.setattr(near_documents, "LONG_LIST", 9)
    assert {r.doc_id: r.component_id for r in near_duplicates(df).collect()} == want


def test_full_sets_are_compared_only_where_bitmaps_allow(monkeypatch):
    rng = random.Random(6)
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.1 else w for w in base) for _ in range(80)] + [" ".join(base)] * 2
    rows = len(texts)
    table = pa.table({"hood": [1] * rows, "block": [0] * rows, "id": range(rows), "visits": [k % 2 == 1 for k in range(rows)], "text": texts})
    compared, shared = [], near_documents._shared
    monkeypatch.setattr(near_documents, "_shared", lambda *args: compared.extend(args[3]) or shared(*args))
    links = near_documents._linker(4, 80)(table).to_pylist()
    assert {"a": rows - 2, "b": rows - 1} in links and len(compared) < rows


def test_postings_move_without_signatures(spark, monkeypatch):
    staged = {}
    monkeypatch.setattr(near_documents, "stage", lambda df, name: staged.setdefault(name, stage(df, name)))
    near_duplicates(spark.createDataFrame(list(enumerate(_copies(random.Random(4), 3, 4, 60))), "doc_id long, text string"))
    assert {t for _, t in staged["postings"].dtypes} == {"bigint"}


def test_one_of_each_keeps_one_of_repeated_rows_and_all_without_id(spark):
    text = " ".join(f"w{k}" for k in range(40))
    df = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None), (4, None)], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in one_of_each(df).collect()) == ["1", "3", "4", "None"]
    assert one_of_each(df.limit(0)).count() == 0


def test_different_texts_with_one_id_both_stay(spark):
    one, other = (" ".join(f"{c}{k}" for k in range(40)) for c in "ab")
    rows = [(1, one, "x"), (1, other, "y"), (1, other, "y"), (2, one + " more", "z"), (3, None, None), (None, one, "n")]
    out = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    got = [(r.doc_id, (r.text or "")[:2]) for r in out.collect()]
    assert out.columns == ["doc_id", "text", "row"] and len(got) == 4
    assert (1, "b0") in got and (3, "") in got and (None, "a0") in got and ((1, "a0") in got) != ((2, "a0") in got)


def test_blank_lines_of_any_kind_stay(spark):
    rows = [(1, "one line\r\n\r\n\t\r\nother\r\n", 1), (2, "one line\n\r\n \t\nnew", 2)]
    out = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, stays int"))
    assert sorted(map(tuple, out.collect())) == [(1, rows[0][1], 1, 2, 0), (2, "\r\n \t\nnew", 2, 2, 1)]


def test_components_of_paths_loops_and_repeats(spark):
    edges = [(k + 1, k) for k in range(40)] + [(100, 101), (101, 100), (102, 101), (5, 5), (None, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in (100, 101, 102)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_line_dedup_equals_brute_force(spark):
    rng = random.Random(5)
    lines = _copies(rng, 10, 6, 30) + ["short", "Short ", "", "  ", "é😀", "tiny"]
    texts = [None, "", "\n\n"] + ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    got = dedup_lines(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_lines int")).collect()
    first = {}
    for k, t in enumerate(texts):
        for p, line in enumerate((t or "").split("\n")):
            first.setdefault(line.strip(" ").lower(), (k, p))
    first.pop("")
    groups = grouped({x: {x[k : k + 7] for k in range(max(1, len(x) - 6))} for x in first})
    keep = {min(first[x] for x in groups if groups[x] == g) for g in set(groups.values())}
    for r in got:
        old = texts[r.doc_id]
        want = None if old is None else "\n".join(x for p, x in enumerate(old.split("\n")) if not x.strip(" ") or (r.doc_id, p) in keep)
        assert r.text == want
        assert r.n_lines == sum(bool(x.strip(" ")) for x in (old or "").split("\n"))


def test_half_alike_lines_are_not_compared_in_full(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(line_dedup, "stage", lambda df, name: staged.append((name, stage(df, name))) or staged[-1][1])
    rng = random.Random(8)
    base = [f"w{rng.randrange(10**6)}" for _ in range(50)]
    lines = [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.2 else w for w in base) for _ in range(60)]
    out = dedup_lines(spark.createDataFrame(list(enumerate([" ".join(base)] * 3 + lines)), "doc_id long, text string"))
    sets = {k: {x[p : p + 7] for p in range(len(x) - 6)} for k, x in enumerate([" ".join(base), *lines])}
    assert out.where("n_dropped = 0").count() == len(set(grouped(sets).values()))
    _, *rest = [df for name, df in staged if name == "line_pairs"]
    assert rest and all(df.count() <= len(lines) for df in rest)


def test_long_lines_are_told_apart_by_their_bitmaps(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(line_dedup, "stage", lambda df, name: staged.append((name, stage(df, name))) or staged[-1][1])
    rng = random.Random(9)
    base = [f"w{rng.randrange(10**6)}" for _ in range(100)]
    lines = [" ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.1 else w for w in base) for _ in range(60)]
    out = dedup_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    want = grouped({k: {x[p : p + 7] for p in range(len(x) - 6)} for k, x in enumerate(lines)})
    assert {r.doc_id for r in out.where("n_dropped = 0").collect()} == set(want.values())
    _, *rest = [df for name, df in staged if name == "line_pairs"]
    assert rest and all(df.count() <= len(lines) for df in rest)


def test_texts_do_not_move_to_lose_their_lines(spark):
    df = spark.createDataFrame([(1, "one\ntwo", 7), (2, "two\n\nthree", 8), (2, "two\n\nthree", 9), (3, None, 9)], "doc_id long, text string, row int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = dedup_lines(df)
        plan = out._jdf.queryExecution().executedPlan().toString()
        got = sorted(map(tuple, out.collect()), key=lambda r: (r[0], r[2]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan
    assert got == [(1, "one\ntwo", 7, 2, 0), (2, "\nthree", 8, 2, 1), (2, "\nthree", 9, 2, 1), (3, None, 9, 0, 0)]


def test_signatures_cover_every_shingle_of_lines_of_any_length(spark):
    lines = ["", "a", "seven77", "eight888", "nine 9999", "ten 101010", "eleven 1111", "é😀 twelve 12", "x" * 50]
    got = line_dedup.line_signatures(spark.createDataFrame([(x,) for x in lines + lines[3:5]], "line string")).collect()
    assert sorted(r.seen for r in got) == [1] * (len(lines) - 2) + [2, 2]
    sets = spark.createDataFrame([(x,) for x in lines], "line string").selectExpr("xxhash64(line) id", "line").withColumn("x", line_dedup._set("line")).collect()
    want = {r.id: [min(x ^ m for x in r.x) for m in line_dedup._masks()] for r in sets}
    assert {r.id: [r[f"m{k}"] for k in range(line_dedup.HASHES)] for r in got} == want


def test_first_lines_drops_only_texts_that_lost_every_line(spark):
    df = spark.createDataFrame([(1, "same line", "a"), (2, "same line", "b"), (3, "", "c"), (4, None, "d"), (None, "same line", "e")], "doc_id long, text string, lang string")
    out = first_lines(df)
    assert out.columns == df.columns
    assert sorted(r.lang for r in out.collect()) == ["a", "c", "d", "e"]
    assert first_lines(df.limit(0)).count() == 0
