"""Decontamination, host quality, secrets, licences and language, on texts made up here."""

import base64
import gzip
import random
import textwrap
import time
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest

from flightlake.llm import language, secret_scan
from flightlake.llm.decontaminate import benchmark_overlaps, decontaminate
from flightlake.llm.host_quality import quality_verdicts, text_measures
from flightlake.llm.licence_texts import NOTICES
from flightlake.llm.licences import licence_notices
from flightlake.llm.secret_scan import find, scan, secret_spans
from tests.llm.brute import WORD, repeat_words


def test_benchmark_items_are_found_despite_substitutions(spark):
    rng = random.Random(1)
    word = lambda: f"w{rng.randrange(5000)}"
    item = [word() for _ in range(24)]
    changed = list(item)
    changed[5], changed[13], changed[21] = "other", "words", "here"
    other = [word() for _ in range(200)]
    rows = [(1, " ".join(other[:50] + item + other[50:])), (2, ", ".join(other[:9] + changed)), (3, " ".join(other)), (4, None), (5, "short"), (None, " ".join(item)), (6, " ".join(item[:9] + other))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, " ".join(item).upper()), (8, None), (9, "too short"), (None, " ".join(item))], "item_id long, text string")
    assert {tuple(r) for r in benchmark_overlaps(docs, bench).collect()} == {(1, 7, 24, 24), (2, 7, 21, 24)}
    assert sorted(str(r.doc_id) for r in decontaminate(docs, bench).collect()) == ["3", "4", "5", "6", "None"]
    assert decontaminate(docs, bench.limit(0)).count() == len(rows)


def test_an_item_with_every_third_word_replaced_is_found(spark):
    item = [f"w{k}" for k in range(25)]
    text = " ".join(f"x{k}" if k % 3 == 0 else w for k, w in enumerate(item))
    found = benchmark_overlaps(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 16, 25)]


def test_a_long_quote_of_a_longer_item_is_found(spark):
    item = [f"w{k}" for k in range(300)]
    quote = ["other" if k % 10 == 0 else w for k, w in enumerate(item)]
    rows = [(1, "a b c " + " ".join(item[90:230])), (2, " ".join(quote[100:140])), (3, " ".join(item[90:110]))]
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 7, 140, 300), (2, 7, 36, 300)}


def test_measures_equal_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", " \t", "a", "a b", "a b c a b c", "x x x x", "# $ é\x0b*|<>\n\n# $ é\x0b*|<>", "a b c d a b c"]
    texts += ["".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#"]) for _ in range(rng.randrange(300))) for _ in range(60)]
    got = text_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in got:
        t = texts[r.doc_id] or ""
        lines = [x for x in t.split("\n") if WORD.search(x)]
        want = (len(WORD.findall(t)), sum(map(len, WORD.findall(t))), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), repeat_words(t))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t


def test_a_soft_failure_counts_only_on_a_distrusted_host(spark):
    fine = " ".join(f"word{k}" for k in range(60))
    noisy = fine + " #" * 10
    rows = [(k, fine, "good") for k in range(60)] + [(100, noisy, "good")] + [(200 + k, noisy, "bad") for k in range(60)] + [(300, fine, "bad"), (301, "few words", None), (302, None, None)]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(rows)
    assert got[100].soft_failed and got[100].kept and not got[200].kept and got[300].kept
    assert got[301].base_failed and not got[301].kept and not got[302].kept


# The credentials below are invented for these tests.
@pytest.mark.parametrize(
    ("text", "want"),
    [
        ("Token = 'abcd.efgh'", [(0, 18, "assign")]),
        ("password: token: abcdefgh12", []),
        ("api_key=short AKIA0123456789AB x", [(14, 30, "access")]),
        ("to\u212aen=abcdefgh", []),  # U+212A in place of K is not a letter of the pattern
        ("é " + "0a" * 16 + "Z", [(2, 34, "hex")]),
        ("secret=" + "f" * 32, [(0, 39, "assign"), (7, 39, "hex")]),
    ],
)
def test_open_secrets(text, want):
    assert sorted(find(text)) == want


def test_secrets_in_nested_encodings_map_to_the_outermost_part(spark):
    inner = "password=hunter2hunter2 and some more plain text"
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    twice = base64.b64encode(f"see {packed}".encode()).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in "secret=abcdefghij")
    for part in (packed, twice, quote(inner, safe=""), escaped):
        base, found = scan(f"x {part} y")
        assert (2, 2 + len(part), "encoded-assign") in found and not base
    df = spark.createDataFrame([(1, None), (2, f"x {twice}"), (3, "%25" * 50)], "doc_id long, text string")
    got = {r.doc_id: r for r in secret_spans(df).collect()}
    assert got[1].spans == "" and got[1].n_hex == 0
    assert got[2].n_assign == 0 and got[2].spans == f"encoded-assign:2:{2 + len(twice)}"


def test_every_place_of_a_repeated_encoded_secret_is_reported():
    inner = "password=hunter2hunter2 and more"  # made up for this test
    once, other = base64.b64encode(inner.encode()).decode(), quote(inner, safe="")
    text = f"{once} x {once} x {other}"
    starts = [0, len(once) + 3, 2 * len(once) + 6]
    assert scan(text)[1] == [(a, a + n, "encoded-assign") for a, n in zip(starts, [len(once), len(once), len(other)])]


# The credentials and the noise around them are made up for this test.
@pytest.mark.parametrize("secret", ["token=abcdefgh", "password=hunter22", "AKIA0123456789AB"])
def test_short_and_wrapped_base64_is_opened(secret):
    kind = "encoded-access" if secret.startswith("AKIA") else "encoded-assign"
    short = base64.b64encode(secret.encode()).decode()
    assert scan(f"x {short} y")[1] == [(2, 2 + len(short), kind)]
    rng = random.Random(9)
    noise = "".join(rng.choices("abcdefghijklmnop ", k=400))
    across = base64.encodebytes(f"{noise[:50]} {secret} {noise}".encode()).decode().strip()
    packed = base64.encodebytes(gzip.compress(f"{noise} {secret} {noise}".encode())).decode().strip()
    for part in (across, packed, across.replace("\n", "\r\n  ")):
        for before, after in (("", ""), ("Word\n", "\nword"), ("data: ", "\n\nend"), ("-----BEGIN-----\n", "\n-----END-----")):
            assert (len(before), len(before) + len(part), kind) in scan(before + part + after)[1]


def test_licence_notices(spark):
    text = "Some text.\nreleased under the  MIT license\nLicensed under CC BY-NC 4.0.\n\nnothing under the sun"
    got = licence_notices(spark.createDataFrame([(1, text), (2, None), (3, ""), (None, text)], "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line, r.licence, r.dice) for r in got} == {(1, 1, "MIT", 1.0), (1, 2, "CC-BY-NC-4.0", 1.0)}


def test_licences_inside_lines_and_over_several(spark):
    wrap = lambda text: "\n".join(f" * {line}" for line in textwrap.wrap(" ".join(text.split()), 50))
    mit, bsd2, bsd3, header = NOTICES["MIT"][1], NOTICES["BSD-2-Clause"][0], NOTICES["BSD-3-Clause"][1], NOTICES["GPL-3.0"][1]
    texts = [
        "Copyright (c) 2020 Jo. Released under the MIT License.",
        "A tool.\n\n" + wrap(mit.replace("AUTHORS", "WRITERS")),
        wrap(bsd2),
        "int a;\n" + wrap(bsd3) + "\nint b;",
        wrap(header),
        "Released under the MIT License, its texts licensed under CC BY 4.0.",
        "under the MIT\nlicense",
        "Released under the MIT x y z Released under the MIT License",
        "the terms of the software and of the use of the work are in the text",
    ]
    got = licence_notices(spark.createDataFrame([*enumerate(texts), (0, "x\n" + texts[0])], "doc_id long, text string")).collect()
    want = {(0, 0, "MIT"), (0, 1, "MIT"), (1, 2, "MIT"), (2, 0, "BSD-2-Clause"), (3, 1, "BSD-3-Clause"), (4, 0, "GPL-3.0"), (5, 0, "MIT"), (5, 0, "CC-BY-4.0"), (6, 0, "MIT"), (7, 0, "MIT")}
    assert {(r.doc_id, r.line, r.licence) for r in got} == want and len(got) == len(want)
    assert {r.doc_id: r.dice for r in got}[7] == 1.0


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    parts = {"xx": ["tion", "the", "ing", "of"], "yy": ["ß", "schu", "ung", "ö"]}
    make = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))
    rows = [(k, make(lang, 40), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    model = language.train(spark.createDataFrame([*rows, (999, "ok", None), (998, None, "xx")], "doc_id long, text string, lang string"))
    held = [(k, make(lang, 200), lang) for k, lang in enumerate(["xx", "yy"] * 20)]
    odd = [(100, None, "xx"), (101, "123 !", "yy"), (102, "", "xx")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(held + odd, "doc_id long, text string, lang string"), model).collect()}
    assert sum(got[k].lang_pred == lang for k, _, lang in held) >= 38
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (100, 101, 102))
    assert language.train(spark.createDataFrame([], "doc_id long, text string, lang string")) is None


def test_long_texts_and_batches_pool_like_their_parts():
    model = language.LanguageModel(["a", "b", "c"])
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcdé \n") for _ in range(n)) for n in (5, 70, 3_000_000, 0, 64, 900_000, 300_000)]
    whole = pa.array([*texts, None])
    best, score = model.predict(whole)
    for k, text in enumerate(texts):
        raw = np.frombuffer(text.encode(), np.uint8)
        pooled = model.pool(raw, np.array([0, len(raw)]))[0]
        assert best[k] == pooled.argmax() and score[k] == pytest.approx(pooled.max() / max(pooled.sum(), 1e-9), abs=1e-9)


# made-up credentials for the tests below
LOGIN = "password=correct-horse-42"


def _inner(text: str) -> set:
    return {kind for _, _, kind in scan(text)[1]}


def test_secrets_are_found_through_any_number_of_layers():
    packed = LOGIN.encode()
    for _ in range(40):
        packed = gzip.compress(packed)
    assert _inner(base64.b64encode(packed).decode()) == {"encoded-assign"}
    layered = LOGIN
    for _ in range(12):
        layered = base64.b64encode(layered.encode()).decode()
    assert _inner(layered) == {"encoded-assign"}


def test_secrets_anywhere_in_a_large_packed_part_are_found(monkeypatch):
    rng = random.Random(2)
    words = " ".join(f"w{rng.randrange(10**6)}" for _ in range(60_000))
    monkeypatch.setattr(secret_scan, "CHUNK", 50_000)
    inside = base64.b64encode(LOGIN.encode()).decode()
    for at in (0, 49_990, 49_999, 200_000, len(words)):
        for found in (LOGIN, inside):
            packed = gzip.compress(gzip.compress((words[:at] + f" {found} " + words[at:]).encode()))
            assert _inner(base64.b64encode(packed).decode()) == {"encoded-assign"}
    assert not _inner(base64.b64encode(gzip.compress(words.encode())).decode())


@pytest.mark.parametrize("before", ["https://example.org/", "path/", "v1-", "a_b+", "some/long/path/of-parts/"])
def test_base64_behind_other_text_is_found(before):
    coded = base64.b64encode(LOGIN.encode()).decode()
    start = len("see " + before)
    assert (start, start + len(coded), "encoded-assign") in scan(f"see {before}{coded} end")[1]


def test_long_texts_without_blanks_take_time_in_proportion():
    rng = random.Random(3)
    for part in ("x" * 3_000_000 + "%", "%zz" * 1_000_000, "\\" * 2_000_000 + "u", base64.b64encode(rng.randbytes(2_000_000)).decode(), "/-_+" * 700_000):
        began = time.monotonic()
        assert _inner(part + " " + quote(LOGIN)) == {"encoded-assign"}
        assert time.monotonic() - began < 60
