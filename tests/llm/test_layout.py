"""Packing, sharding and chat repair: round trips and brute force on inputs made up here."""

import os
import random
import zlib
from itertools import product

import numpy as np

from flightlake.llm import chat
from flightlake.llm.chat import BETWEEN, INSERT, MERGE, NEXT, RELABEL, ROLES, format_chats, repair
from flightlake.llm.packing import first_fit_decreasing, pack
from flightlake.llm.queries import TOKENIZER
from flightlake.llm.sharding import shard
from tests.helpers import data_dir


def test_packed_pieces_hold_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    documents = spark.read.parquet(data_dir("odd") + "/documents.parquet").limit(150).select("doc_id", "text").dropDuplicates(["doc_id"])
    texts = {r.doc_id: r.text for r in documents.collect()} | {-1: None, -2: "", -3: "It's 42 I’ll\x1c á ΑΣ Σ\n\n ok " * 900}
    got = pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), path, with_ids=True).collect()
    plain = Tokenizer.from_file(path)
    for doc, text in texts.items():
        pieces = sorted((r for r in got if r.doc_id == doc), key=lambda r: r.start)
        ids = [k for r in pieces for k in r.ids]
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r.start for r in pieces] == np.cumsum([0, *[r.length for r in pieces]])[:-1].tolist()
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.doc_tokens == len(ids) for r in pieces)
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and sum(own[-1]) <= 4096


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.array([random.Random(k).randrange(1, 100) for k in range(300)])
    bins, offsets = first_fit_decreasing(lengths, 100)
    used: list[int] = []
    for item in np.argsort(-lengths, kind="stable"):
        where = next((k for k, n in enumerate(used) if n + lengths[item] <= 100), len(used))
        used += [0] * (where == len(used))
        assert (bins[item], offsets[item]) == (where, used[where])
        used[where] += lengths[item]


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(6)
    rows = [(k, "é" * rng.randrange(200), "old") for k in range(4000)] + [(5000, None, "old"), (5001, "", None)]
    got = shard(spark.createDataFrame(rows, "doc_id long, text string, slot string"), 6).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    size = lambda r: len((r.text or "").encode()) + 8
    total, sizes = sum(map(size, got)), [sum(size(r) for r in got if r.shard == k) for k in range(6)]
    assert max(abs(n - total / 6) for n in sizes) <= 420
    assert all(sorted(r.slot for r in got if r.shard == k) == list(range(sum(r.shard == k for r in got))) for k in range(6))
    assert shard(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sharding_leaves_any_column_as_it_is(spark):
    rows = [(k, f"t{k}", -k, k % 3, "p", 7) for k in range(50)]
    df = spark.createDataFrame(rows, "doc_id long, text string, first long, piece int, key string, n int")
    out = shard(df, 3)
    assert out.columns == [*df.columns, "shard", "slot"] and sorted(tuple(r)[:6] for r in out.collect()) == rows


def _least(said: tuple) -> float:
    """Cheapest cost over every way to give the turns roles."""
    best = 1e9
    for roles in product(ROLES, repeat=len(said)):
        cost, before = 0.0, ""
        for was, role in zip(said, roles):
            ways = [MERGE] * (before == role) + [INSERT * len(BETWEEN[pair]) for pair in [(before, role)] if pair in BETWEEN]
            cost, before = cost + min(ways, default=1e9) + RELABEL * (was != role), role
        best = min(best, cost)
    return best


def test_repair_is_cheapest_and_legal():
    rng = random.Random(7)
    for _ in range(150):
        said = tuple(rng.choice([*ROLES, None]) for _ in range(rng.randrange(1, 6)))
        cost, before = 0.0, ""
        for was, (role, action, gap) in zip(said, repair(list(said))):
            for step in gap if action == "merge" else (*gap, role):
                assert step in NEXT[before]
                before = step
            assert before == role
            cost += INSERT * len(gap) + MERGE * (action == "merge") + RELABEL * (was != role)
        assert cost == _least(said)


def test_cut_conversations_cost_as_much_as_whole_ones(spark):
    rng = random.Random(8)
    # a made-up conversation whose roles are partly wrong, long enough for several segments
    said = [rng.choice(["user", "assistant", "assistant", "system", None]) for _ in range(700)]
    rows = [(1, k, r, f"t{k}") for k, r in enumerate(said)] + [(None, 1, "User", None), (2, None, "assistant", "hi")]
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    price = lambda role, was, action, gap: INSERT * gap + MERGE * (action == "merge") + RELABEL * (was != role)
    whole = sum(price(role, was, action, len(gap)) for was, (role, action, gap) in zip(said, repair(said)))
    assert sum(price(r.role, r.old_role, r.action, r.n_inserted) for r in got if r.conv_id == 1) == whole
    rendered = {r.conv_id: r.rendered for r in got if r.conv_id != 1}
    assert rendered == {None: "<|user|>\n", 2: "<|user|>\nhi"}
    assert "".join(r.rendered for r in sorted((r for r in got if r.conv_id == 1), key=lambda r: r.turn)).count("<|end|>") == sum(r.n_inserted + (r.action != "merge") for r in got if r.conv_id == 1) - 1


def test_segments_are_bounded_whatever_the_turn_numbers(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    inner = chat._render

    def watched(rows):
        sizes.add(len(rows) > chat.SEGMENT)
        return inner(rows)

    monkeypatch.setattr(chat, "_render", watched)
    # made-up turns: many share a number, have none, or are copies
    rows = [(None, k % 3, "user", f"t{k}") for k in range(600)] + [(1, None, "assistant", f"t{k}") for k in range(600)] + [(2, 5, "user", "same")] * 600
    got = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(got) == len(rows) and sizes.value == 0
    assert sum(r.rendered.startswith("<|user|>") for r in got if r.conv_id == 2) == 1
