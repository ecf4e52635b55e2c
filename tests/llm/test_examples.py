"""Fingerprints, fill-in-the-middle examples and vector codes against plain versions, on inputs made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from flightlake.llm import fingerprints
from flightlake.llm.fill_middle import fill_in_middle, restored
from flightlake.llm.fingerprints import SEGMENTS, Decoder, keys_of, near_fingerprints
from flightlake.llm.vector_codes import codebook_digest, compress, nearest
from tests.llm.brute import WORD

ODD = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "A b\tc\nd", "é ß   x 😀", "x " * 70000]


def _plain_fingerprint(text) -> int:
    own = WORD.findall((text or "").translate({k: k + 32 for k in range(65, 91)}))
    codes = [xxh64_intdigest(" ".join(own[k : k + 4]).encode(), 42) for k in range(max(1, len(own) - 3))] if own else []
    return sum(1 << b for b in range(64) if 2 * sum(c >> b & 1 for c in codes) > len(codes))


def _plain_groups(prints: dict[int, int]) -> dict[int, int]:
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a], changed = group[b], True
    return group


def _texts(rng: random.Random) -> list[str]:
    out = []
    for _ in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(400)]
        for _ in range(8):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(400)] = "other"
            out.append(" ".join(own))
    return out


@pytest.mark.parametrize("block", [16_384, 9])
def test_near_fingerprints_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", block)
    rows = [(k, t, "old") for k, t in enumerate(ODD + _texts(random.Random(4)))]
    got = near_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, print string")).collect()
    prints = {k: _plain_fingerprint(t) for k, t, _ in rows}
    groups = _plain_groups(prints)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{prints[k]:016x}", groups[k]) for k in prints}
    assert 1 < len(set(groups.values())) < len(groups)


def test_rows_without_id_and_no_rows_have_fingerprints(spark):
    df = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (3, None)], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.component_id) for r in near_fingerprints(df).collect()) == [("3", 3), ("7", 7), ("7", 7), ("None", None)]
    assert near_fingerprints(df.limit(0)).count() == 0


def test_fingerprints_with_four_changes_share_a_key():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    changed = prints ^ np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in prints], np.uint64)
    decoders = [Decoder(width) for width in SEGMENTS]
    before, after = (set(zip(*(x.tolist() for x in keys_of(p, decoders)))) for p in (prints, changed))
    assert {row for _, row in before & after} == set(range(len(prints)))


def test_examples_follow_the_plain_rule_and_restore_the_text(spark):
    rng = random.Random(3)
    texts = [None, "", "\n", "no end", "a\r\n\n\nb", "holds <S> itself\nline\n", "ends in <\nS>\n", "é😀\nß\x00\n", "long line " * 200_000]
    texts += ["".join(rng.choice(["é\n", "line\n", "<P\n", "\n", "😀 tail"]) for _ in range(rng.randrange(12))) for _ in range(80)]
    rows = [(k, t, 9) for k, t in enumerate(texts)] + [(3, "no end", 9), (None, "some\nlines\n", 9)]
    examples = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, n int"))
    got = restored(examples).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "some\nlines\n" if r.doc_id is None else texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        code = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(code[k : k + 8], 16) for k in (0, 8, 16, 24)]
        a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
        first, middle, last = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
        if not text or re.search("<[PSM]>", text):
            want = ("plain", None, None, text)
        elif h[3] % 100 < 50:
            want = ("spm", len(first), len(middle), f"<S>{last}<P>{first}<M>{middle}")
        else:
            want = ("psm", len(first), len(middle), f"<P>{first}<S>{last}<M>{middle}")
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == want and r.n == len(lines)
        assert r.text == text and r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert restored(examples.limit(0)).count() == 0


def _plain_codes(rows: list[tuple]) -> tuple[dict, list]:
    """Codes, errors and codebooks by loops over Python numbers."""
    whole = {k: [int(np.floor(1024 * float(x))) for x in v] for k, v, _ in sorted(rows)}
    width = len(next(iter(whole.values()))) // 4
    part = lambda v, p: v[p * width : (p + 1) * width]
    books = [[part(v, p) for v in list(whole.values())[:256]] for p in range(4)]

    def assign(own, book):
        far = [sum((x - y) ** 2 for x, y in zip(own, entry)) for entry in book]
        return far.index(min(far)), min(far)

    for turn in range(5):
        found = {k: [assign(part(v, p), books[p]) for p in range(4)] for k, v in whole.items()}
        if turn < 4:
            for p in range(4):
                for e in range(len(books[p])):
                    own = [part(whole[k], p) for k in whole if found[k][p][0] == e]
                    if own:
                        books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    return found, books


def test_vector_codes_equal_plain_loops(spark):
    rng = np.random.default_rng(5)
    rows = [(k, rng.normal(0, 0.2, 8).astype(np.float32).tolist(), int(rng.integers(4)) or None) for k in range(420)]
    odd = [(900, None, 1), (901, [0.1] * 7 + [None], 1), (902, [float("nan")] * 8, 2), (903, [float("-inf")] + [0.0] * 7, 2)]
    df = spark.createDataFrame([(*r, "old") for r in rows + odd], "vec_id long, embedding array<float>, label int, code string")
    codes, books = compress(df.repartition(5))
    found, plain = _plain_codes(rows)
    got = {r.vec_id: r for r in codes.collect()}
    assert set(got) == set(found)
    assert books.tolist() == plain
    assert codebook_digest(books) == hashlib.sha256(",".join(str(x) for p in plain for e in p for x in e).encode()).hexdigest()
    by_label: dict = {}
    for k, _, label in rows:
        by_label[label] = by_label.get(label, 0) + sum(e for _, e in found[k])
    for k, _, label in rows:
        assert (got[k].code, got[k].error) == ("".join(f"{i:02x}" for i, _ in found[k]), sum(e for _, e in found[k]))
        assert got[k].label_error == by_label[label]


def test_few_equal_or_no_vectors(spark):
    df = spark.createDataFrame([(2, [0.5] * 4, None), (2, [0.5] * 4, None), (1, [9e9] * 4, 3), (None, [0.25] * 4, 3), (5, [1.0], 3)], "vec_id long, embedding array<float>, label int")
    codes, books = compress(df)
    assert sorted((str(r.vec_id), r.code, r.error) for r in codes.collect()) == [("1", "00" * 4, 0), ("2", "01" * 4, 0), ("2", "01" * 4, 0), ("None", "03" * 4, 0)]
    assert books.shape == (4, 4, 1)
    codes, books = compress(df.limit(0))
    assert codes.count() == 0 and books is None


def test_equally_near_entries_give_the_lower_index():
    index, distance = nearest(np.array([[0], [5]]), np.array([[-1], [1], [1], [5]]))
    assert index.tolist() == [0, 3] and distance.tolist() == [1, 0]
