"""Licence notices in texts: stretches of words compared with templates by the Dice coefficient of their word pairs.

1. A stretch that is similar enough holds most of a template's pairs, so it holds one of the template's rarest. Texts
   are joined with those few pairs, and only a text and a template that meet there go on.
2. All pairs that such a text shares with the template are laid out by position. The best stretch begins and ends
   with a run of shared pairs, since one more shared pair never lowers the coefficient. So every run is tried as the
   start, with every end that the coefficient allows.
3. Of stretches that overlap, the one that shares the most pairs stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.licence_texts import NOTICES
from flightlake.llm.sizing import small
from flightlake.session import stage

#: Share of the texts in which the templates' pairs are counted to learn which are rare; it changes no result.
COUNTED = 0.02


def _words(text: Column) -> Column:
    """Runs of letters and digits, without case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _pairs(texts: DataFrame, *keep: str) -> DataFrame:
    """`keep` and pair, a row for each distinct word pair of `text`."""
    words = texts.select(*keep, _words(F.col("text")).alias("w"))
    pairs = F.transform(F.sequence(F.lit(0), F.size("w") - 2), lambda k: F.xxhash64(F.get("w", k), F.get("w", k + 1)))
    made = words.select(*keep, F.when(F.size("w") > 1, F.array_distinct(pairs)).alias("pairs"))
    # an outer explode: else the planner adds filters that compute the pairs anew
    return made.select(*keep, F.explode_outer("pairs").alias("pair"))


def _placed_pairs(texts: DataFrame, *keep: str) -> DataFrame:
    """`keep`, pos, line and pair, a row for each word pair of `text`; line is that of the pair's first word."""
    lines = F.transform(F.split("text", "\n"), lambda t, line: F.transform(_words(t), lambda w: F.struct(w.alias("w"), line.alias("line"))))
    words = texts.select(*keep, F.flatten(lines).alias("w"))
    pair = lambda k: F.struct(k.alias("pos"), F.get("w", k)["line"].alias("line"), F.xxhash64(F.get("w", k)["w"], F.get("w", k + 1)["w"]).alias("pair"))
    pairs = F.when(F.size("w") > 1, F.transform(F.sequence(F.lit(0), F.size("w") - 2), pair))
    return words.select(*keep, F.explode_outer(pairs).alias("p")).select(*keep, "p.*")


def _stretches(shared: DataFrame, percent: int) -> DataFrame:
    """The best stretch from each run of shared pairs: doc_id, body, template, start, end, line, k and dice."""
    own = ["doc_id", "body", "template"]
    by_place = Window.partitionBy(*own).orderBy("pos")
    # gap: how many pairs before this one the template lacks; it stays the same within a run
    placed = shared.withColumn("gap", F.col("pos") - F.row_number().over(by_place))
    placed = placed.withColumn("first", F.coalesce(F.col("gap") != F.lag("gap").over(by_place), F.lit(True)))
    placed = placed.withColumn("last_seen", F.coalesce(F.lag("pos").over(Window.partitionBy(*own, "pair").orderBy("pos")), F.lit(-1)))
    # a coefficient of p allows m (2 - 2p) / p foreign pairs; ends are looked up in blocks of that many
    room = F.floor(F.col("m") * (200 - 2 * percent) / percent)
    placed = stage(placed.withColumn("room", room).withColumn("block", F.floor(F.col("gap") / (room + 1))), "shared_pairs")
    starts = placed.where("first").select(*own, F.col("pos").alias("start"), "line", F.col("gap").alias("gap0"), F.explode(F.array("block", F.col("block") + 1)).alias("block"))
    ends = placed.select(*own, "block", "m", "room", "gap", "last_seen", F.col("pos").alias("end"))
    tried = starts.join(ends, [*own, "block"]).where("end >= start and gap - gap0 <= room")
    # a pair that the stretch repeats counts once
    k = F.sum(F.when(F.col("last_seen") < F.col("start"), 1).otherwise(0)).over(Window.partitionBy(*own, "start").orderBy("end"))
    tried = tried.withColumn("k", k).withColumn("dice", 2 * F.col("k") / (F.col("k") + F.col("gap") - F.col("gap0") + F.col("m")))
    best = tried.where(F.col("dice") >= percent / 100).groupBy(*own, "start", "line").agg(F.max_by(F.struct("end", "k", "dice"), F.struct("dice", -F.col("end"))).alias("best"))
    return best.select(*own, "start", "line", "best.*")


def _apart(found: DataFrame) -> DataFrame:
    """`found` without stretches that overlap a better one that stays: doc_id, line, licence, dice."""
    text = Window.partitionBy("doc_id", "body").orderBy("start", "end", "template")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    marked = found.withColumn("new", F.when(F.col("start") <= reached, 0).otherwise(1))
    heaps = marked.withColumn("heap", F.sum("new").over(text.rowsBetween(Window.unboundedPreceding, 0)))
    ranked = F.struct((-F.col("k")).alias("k"), (-F.col("dice")).alias("dice"), "licence", "start", "end", "line")
    heaps = heaps.groupBy("doc_id", "body", "heap").agg(F.sort_array(F.collect_list(ranked)).alias("all"))
    meets = lambda one: lambda other: (one["start"] <= other["end"]) & (other["start"] <= one["end"])
    kept = F.aggregate("all", F.slice("all", 1, 1), lambda kept, one: F.when(F.exists(kept, meets(one)), kept).otherwise(F.concat(kept, F.array(one))))
    return heaps.select("doc_id", F.explode(kept).alias("f")).select("doc_id", "f.line", "f.licence", (-F.col("f.dice")).alias("dice"))


def licence_notices(documents: DataFrame, templates: dict[str, str | tuple[str, ...]] = NOTICES, percent: int = 80) -> DataFrame:
    """doc_id, line (from 0), licence and dice for each stretch of a text that matches a template by at least `percent` %.

    `templates` maps a licence to the text or texts that state it, of any length. A stretch may lie inside a line or
    run over several; line is where it starts. Overlapping stretches give the one that shares the most word pairs,
    then the closest, then the first by name. A licence stated twice in a line, or by rows that repeat a doc_id, gives
    one row per line. Null texts and ids match nothing. Columns other than doc_id and text are ignored.
    """
    spark = documents.sparkSession
    texts = [(name, text) for name, own in templates.items() for text in ((own,) if isinstance(own, str) else own)]
    known = spark.createDataFrame([(k, *row) for k, row in enumerate(texts)], "template int, licence string, text string")
    known = _pairs(known, "template", "licence").where("pair is not null")
    known = stage(known.withColumn("m", F.count("*").over(Window.partitionBy("template"))), "templates")
    docs = documents.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("body", F.xxhash64("text"))
    seen = _pairs(docs.sample(COUNTED, 1)).join(F.broadcast(known.select("pair").distinct()), "pair").groupBy("pair").agg(F.count("*").alias("seen"))
    rank = F.row_number().over(Window.partitionBy("template").orderBy(F.coalesce("seen", F.lit(0)), "pair"))
    # a coefficient of p needs p / (2 - p) of the template's pairs, so one of any set larger than the rest
    need = F.ceil(F.col("m") * percent / (200 - percent))
    rare = stage(known.join(seen, "pair", "left").withColumn("rank", rank).where(F.col("rank") <= F.col("m") - need + 1).select("template", "pair"), "rare_pairs")
    met = stage(_pairs(docs, "doc_id", "body").join(F.broadcast(rare), "pair").select("doc_id", "body", "template").distinct(), "suspects")
    suspects = docs.join(small(met.select("doc_id", "body").distinct()), ["doc_id", "body"], "left_semi")
    shared = _placed_pairs(suspects, "doc_id", "body").join(F.broadcast(known), "pair").join(small(met), ["doc_id", "body", "template"], "left_semi").distinct()
    enough = F.size(F.collect_set("pair").over(Window.partitionBy("doc_id", "body", "template"))) >= need
    shared = shared.withColumn("enough", enough).where("enough").drop("enough", "licence")
    found = _stretches(shared, percent).join(F.broadcast(known.select("template", "licence").distinct()), "template")
    return _apart(found).groupBy("doc_id", F.col("line").cast("long").alias("line"), "licence").agg(F.max("dice").alias("dice"))
