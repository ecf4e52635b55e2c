"""Fuzzy line dedup: MinHash over character shingles, banding, exact Jaccard, and one line kept per component.

Everything is DataFrame work inside the JVM. A line's signature is the minimum of its shingle hashes under `HASHES`
exclusive-or masks, which one hash aggregation finds for all lines at once; equal lines fall together on the way.
Each of the `HASHES` bands combines three signature values. The bands overlap, so that few hashes give a high recall:
a pair at the threshold of 0.8 shares a band with probability 0.996, one at 0.9 with 0.9999.

Lines that share a band form a bucket. Each is first compared with the bucket's most frequent line, as a rule the
original of the others. Only lines that this leaves outside the component of that line meet the rest of the bucket:
first by bitmaps of their shingles, which rule out most pairs before any text moves, then in full, likeliest partners first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.components import connected_components
from flightlake.llm.sizing import small
from flightlake.session import stage

SHINGLE = 7
HASHES = 13
#: Equal signature values from which two lines are compared in full; a pair at the threshold has fewer with probability 0.0002.
AGREEING = 5
#: 64-bit words of the bitmap by which lines are compared before their texts are; a power of two.
WORDS = 32
#: Shingles of a line that one row of the signature aggregation holds, so that fewer rows seek their group.
ABREAST = 4


def _masks() -> list[int]:
    """One 64-bit mask per hash; the top bits differ, so that small sets give different minima."""
    step, out = 0x9E3779B97F4A7C15, []
    for k in range(HASHES):
        mask = (k << 60 | (step * (k + 1) % (1 << 64)) >> 4) % (1 << 64)
        out.append(mask - (1 << 64) if mask >> 63 else mask)
    return out


#: White space at the edges of a line, such as the \r of a CRLF line end, is no part of it.
WHITE = " \t\r\x0b\x0c"


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE))


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, pos, line for every line, white space at its edges and case removed; rows without text have none."""
    cut = documents.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
    return cut.withColumn("line", F.lower(_bare(F.col("line"))))


def _starts(units: Column) -> Column:
    """Byte positions of the shingles of a UTF-16 text; a shorter one has one shingle."""
    return F.sequence(F.lit(1), F.greatest(F.length(units) - 2 * SHINGLE + 1, F.lit(1)), F.lit(2))


def _shingle(units: Column, at: Column) -> Column:
    return F.xxhash64(F.substring(units, at, F.lit(2 * SHINGLE)))


def _set(line: str) -> Column:
    """The shingles of a text, repeats included."""
    # as an element of an array the UTF-16 text is made once, not once for each shingle
    return F.transform(F.array(F.encode(line, "UTF-16BE")), lambda units: F.transform(_starts(units), lambda at: _shingle(units, at)))[0]


def _count(lines: Column) -> Column:
    """Non-blank lines of an array of lines; none for null."""
    return F.coalesce(F.size(F.filter(lines, lambda line: _bare(line) != "")), F.lit(0))


def line_signatures(lines: DataFrame) -> DataFrame:
    """id, seen (occurrences) and m0, m1, ... for each distinct `line`; id is its hash."""
    units = lines.select(F.xxhash64("line").alias("id"), F.encode("line", "UTF-16BE").alias("units"))
    units = units.withColumn("last", F.greatest(F.length("units") - 2 * SHINGLE + 1, F.lit(1)))
    starts = units.select("id", "units", "last", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(2 * ABREAST))).alias("at"))
    # past the end of a line its last shingle is repeated, which changes no minimum
    hashed = starts.select("id", "at", *[_shingle(F.col("units"), F.least(F.col("at") + 2 * k, "last")).alias(f"x{k}") for k in range(ABREAST)])
    least = [F.min(F.least(*[F.col(f"x{j}").bitwiseXOR(F.lit(m)) for j in range(ABREAST)])).alias(f"m{k}") for k, m in enumerate(_masks())]
    return hashed.groupBy("id").agg(F.count_if(F.col("at") == 1).alias("seen"), *least)


def _postings(signatures: DataFrame) -> DataFrame:
    bands = [F.xxhash64(*[F.col(f"m{(k + d) % HASHES}") for d in (0, 1, 4)], F.lit(k)) for k in range(HASHES)]
    return signatures.select("id", "seen", F.explode(F.array(*bands)).alias("key"))


def _agreeing(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """The pairs (a, b) whose signatures have at least `AGREEING` values in common."""
    names = [f"m{k}" for k in range(HASHES)]
    left, right = (signatures.select(F.col("id").alias(k), F.array(*names).alias(f"m_{k}")) for k in ("a", "b"))
    equal = sum((F.col("m_a")[k] == F.col("m_b")[k]).cast("int") for k in range(HASHES))
    return pairs.join(left, "a").join(right, "b").where(equal >= AGREEING).select("a", "b")


def _texts(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """id, line and n (size of the shingle set) of the lines whose hash is in the staged table `ids`."""
    texts = lines.select(F.xxhash64("line").alias("id"), "line").join(small(ids), "id").dropDuplicates(["id"])
    return stage(texts.withColumn("n", F.size(F.array_distinct(_set("line")))), "line_texts")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of line hashes, a staged table, whose full shingle sets have at least `percent` % in common."""
    # only texts of these pairs move, in UTF-8, which is half as long as the UTF-16 that shingles are cut from
    some = texts.join(small(stage(_ends(pairs), "line_ids")), "id", "left_semi")
    left, right = (some.select(*[F.col(c).alias(c + k) for c in ("id", "line", "n")]) for k in ("_a", "_b"))
    sized = pairs.join(left, F.col("a") == F.col("id_a")).join(right, (F.col("b") == F.col("id_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
    # written with each set once, since the planner may compute a set as often as a filter names it
    shared = F.size(F.array_intersect(_set("line_a"), _set("line_b")))
    return sized.where((100 + percent) * shared >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _level(size: Column) -> Column:
    """How often the shingles of a set of this size are halved before they mark bits."""
    return F.greatest(F.floor(F.log2(size / (32 * WORDS))), F.lit(0)).cast("int")


def _bitmaps(texts: DataFrame, percent: int) -> DataFrame:
    """id, n, level and w0, w1, ...: a bitmap of each line's shingles, for its own level and that of the largest similar line.

    At level k one shingle in 2**k marks a bit, so that long lines do not fill the bitmap.
    """
    levels = F.array_distinct(F.array(_level(F.col("n")), _level(F.col("n") * 100 / percent)))
    # dealt by id once, so that neither aggregate moves the marks
    units = texts.select("id", "n", "line").repartition("id").select("id", "n", F.encode("line", "UTF-16BE").alias("units"))
    marks = units.select("id", "n", "units", F.explode(levels).alias("level")).select("id", "n", "level", "units", F.explode(_starts(F.col("units"))).alias("at"))
    marks = marks.select("id", "n", "level", _shingle(F.col("units"), F.col("at")).alias("x")).where("x & (shiftleft(1L, level) - 1) = 0")
    marks = marks.select("id", "n", "level", F.expr("shiftleft(1L, cast(shiftrightunsigned(x, 58) as int))").alias("bit"), F.expr(f"shiftrightunsigned(x, 40) & {WORDS - 1}").alias("word"))
    # one narrow aggregate for all words: one aggregate per word would be too large to be compiled
    words = marks.groupBy("id", "n", "level", "word").agg(F.bit_or("bit").alias("bits"))
    found = words.groupBy("id", "n", "level").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    return found.select("id", "n", "level", *[F.coalesce(F.col("bits")[F.lit(k).cast("long")], F.lit(0).cast("long")).alias(f"w{k}") for k in range(WORDS)])


def _most_bits(total: Column, level: Column, percent: int) -> Column:
    """Bits by which the bitmaps of two similar lines with `total` shingles between them differ at most.

    Every bit that differs stands for a shingle that only one line has. Where many shingles fall on one bit, the limit is
    five standard deviations over what is expected of a pair at the threshold, so about one such pair in a million is lost.
    """
    size = 64 * WORDS
    apart, common = (total * part / (100 + percent) / F.pow(F.lit(2.0), level) for part in (100 - percent, percent))
    expected = size * F.exp(-common / size) * (1 - F.exp(-apart / size))
    return F.least(expected + 5 * F.sqrt(expected), F.when(level == 0, apart))


def _rest_pairs(placed: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of lines around one `head`, but in different components, that may be similar by their bitmaps.

    `joined` tells whether b is in the component of the head, `differ` counts the bits.
    """
    marked = placed.join(bitmaps, "id")
    other = marked.select("head", "level", F.col("id").alias("b"), F.col("c").alias("d"), F.col("joined").alias("with"), F.col("n").alias("n_b"), *[F.col(f"w{k}").alias(f"v{k}") for k in range(WORDS)])
    near = (F.col("c") != F.col("d")) & (F.col("with") | (F.col("id") < F.col("b"))) & (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b"))
    differ = sum(F.bit_count(F.col(f"w{k}").bitwiseXOR(F.col(f"v{k}"))) for k in range(WORDS))
    likely = differ <= _most_bits(F.col("n") + F.col("n_b"), F.col("level"), percent)
    rest = marked.where("not joined").join(other, ["head", "level"]).where(near & likely)
    return rest.select(F.col("id").alias("a"), "b", F.col("with").alias("joined"), differ.alias("differ")).groupBy("a", "b").agg(F.max("joined").alias("joined"), F.min("differ").alias("differ"))


def _still_apart(pairs: DataFrame, named: DataFrame) -> DataFrame:
    """The pairs (a, b) that `named` (node, component) leaves in different components."""
    for end in ("a", "b"):
        pairs = pairs.join(named.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end, "left")
    return pairs.where(F.coalesce("a_in", "a") != F.coalesce("b_in", "b")).drop("a_in", "b_in")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def similar_lines(lines: DataFrame, percent: int = 80) -> DataFrame:
    """(node, component) of line hashes: lines of one component are linked by similarities of at least `percent` %."""
    signatures = stage(line_signatures(lines), "line_signatures")
    posted = _postings(signatures)
    shared = stage(posted.groupBy("key").count().where("count > 1").select("key"), "line_bands")
    members = stage(posted.join(small(shared), "key"), "line_buckets")
    heads = stage(members.groupBy("key").agg(F.max(F.struct("seen", "id"))["id"].alias("a"), F.count("*").alias("n")), "line_heads")
    around = stage(members.join(heads, "key").where("id <> a").groupBy(F.col("a").alias("head"), "id").agg(F.max("n").alias("n")), "line_heads")
    # signatures are compared first, so that only lines with a likely partner have their sets built
    known = stage(_ends(around.select(F.col("head").alias("a"), F.col("id").alias("b"))), "line_ids")
    first = around.select(F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct()
    first = stage(_agreeing(first, signatures.join(small(known), "id", "left_semi")), "line_pairs")
    wanted = _ends(first).unionByName(around.where("n > 2").select("id")).distinct()
    texts = _texts(lines, stage(wanted, "line_ids"))
    links = stage(_confirmed(first, texts, percent), "line_links")
    named = stage(connected_components(links), "line_groups")
    # what the first comparison left apart meets the other lines around its heads
    placed = around.where("n > 2").join(named, F.col("id") == F.col("node"), "left").select("head", "id", F.coalesce("component", "id").alias("c"))
    main = named.select(F.col("node").alias("head"), F.col("component").alias("main"))
    placed = stage(placed.join(main, "head", "left").select("head", "id", "c", (F.col("c") == F.coalesce("main", "head")).alias("joined")), "line_rest")
    apart = stage(placed.where("not joined").select("head").distinct(), "line_apart")
    placed = stage(placed.join(small(apart), "head"), "line_rest")
    some = stage(placed.select("id").distinct(), "line_ids")
    rest = stage(_rest_pairs(placed, stage(_bitmaps(texts.join(small(some), "id"), percent), "line_bitmaps"), percent), "line_pairs")
    # one link joins a line to a component, so each line meets its likeliest partners first, and others only if still apart
    best = stage(rest.groupBy("a", "joined").agg(F.min(F.struct("differ", "b"))["b"].alias("b")).select("a", "b"), "line_pairs")
    links = stage(links.unionByName(_confirmed(best, texts, percent)), "line_links")
    left = stage(_still_apart(rest.join(best, ["a", "b"], "left_anti"), connected_components(links)).select("a", "b"), "line_pairs")
    return connected_components(links.unionByName(_confirmed(left, texts, percent)))


def dedup_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """`documents` with `text` reduced to the lines that stay, plus n_lines and n_dropped (non-blank lines).

    Of each component of similar lines, compared without case and white space at their edges, the first by (doc_id, line number)
    stays. Blank lines stay. A null text stays null with 0 lines; a text that loses every line becomes empty. Rows
    that repeat a doc_id count as one document; rows with a null doc_id are left as they are. Other columns pass
    through, except that columns named n_lines and n_dropped are replaced.
    """
    documents = documents.drop("n_lines", "n_dropped")
    lines = _lines(documents.where("doc_id is not null").select("doc_id", F.col("text").cast("string").alias("text")))
    full = lines.where("line <> ''")
    named = similar_lines(full.select("line"), percent)
    seen = full.select("doc_id", "pos", F.xxhash64("line").alias("node"), F.xxhash64(F.lit(1), "line").alias("more"))
    # equal lines first meet by 128 bits, then by component
    once = seen.groupBy("node", "more").agg(F.min(F.struct("doc_id", "pos")).alias("at"))
    joined = once.join(named, "node", "left")
    group = [F.coalesce("component", "node").alias("c"), F.when(F.col("component").isNull(), F.col("more")).alias("more")]
    kept = joined.groupBy(*group).agg(F.min("at").alias("at")).select("at.doc_id", "at.pos")
    # only the places of lines that go meet the documents, so that texts move at most once
    placed = lines.select("doc_id", "pos", (F.col("line") == "").alias("stays")).unionByName(kept.withColumn("stays", F.lit(True))).repartition("doc_id")
    gone = placed.groupBy("doc_id", "pos").agg(F.max("stays").alias("stays")).where("not stays")
    gone = stage(gone.groupBy("doc_id").agg(F.collect_list("pos").alias("gone")), "dropped_lines")
    # the row travels as one value, so that no column of it can clash with those made here
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").alias("doc"))
    out = rows.join(small(gone, "gone"), F.col("doc") == F.col("doc_id"), "left")
    old = F.col("row")["text"].cast("string")
    # as a field of one value a text is cut once, not once for each line that stays
    cut = F.array(F.struct(F.split(old, "\n", -1).alias("lines"), "gone"))
    left = F.transform(cut, lambda r: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(r["lines"]) - 1), r["gone"]), lambda p: F.get(r["lines"], p)), "\n"))
    dropped = F.transform(cut, lambda r: F.size(F.filter(r["gone"], lambda p: _bare(F.get(r["lines"], p)) != "")))
    cuts = F.col("gone").isNotNull() & old.isNotNull()
    text = F.when(cuts, left[0]).otherwise(old)
    kept = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns]
    return out.select(*kept, _count(F.split(old, "\n", -1)).alias("n_lines"), F.when(cuts, dropped[0]).otherwise(0).alias("n_dropped"))


def first_lines(documents: DataFrame) -> DataFrame:
    """`documents` with deduplicated lines, without the texts that had lines and lost them all."""
    out = dedup_lines(documents).where("n_lines = 0 or n_dropped < n_lines")
    return out.select(*documents.columns)
