"""Quality rules judged per host: failure rates shrunk towards a beta prior that is fitted to all hosts.

Each text is measured by itself. A soft rule alone is weak evidence, so its verdict depends on the host: hosts'
failure rates are pulled towards the common rate, the more so the fewer texts a host has, and only on a host whose
shrunk rate is high does a soft failure reject the text. Texts that fail no rule always stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import stage

BLANK = r"[\x20\x09-\x0D]+"
#: Shrunk failure rate from which a host is distrusted.
DISTRUST = 0.5


def text_measures(documents: DataFrame) -> DataFrame:
    """`documents` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (longs; 0 for a null text).

    Words are runs of other than blanks. n_repeat_words counts the words inside a three-word window that occurs at
    least twice in the text, all occurrences included; n_dup_lines the non-blank lines equal to an earlier line.
    """
    names = [c for c in documents.columns if c not in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    worded = documents.select(*names, text.alias("_t"), F.array_remove(F.split(text, BLANK), "").alias("_w"))
    window = lambda i: F.xxhash64(F.get("_w", i), F.get("_w", i + 1), F.get("_w", i + 2))
    windows = F.when(F.size("_w") > 2, F.transform(F.sequence(F.lit(0), F.size("_w") - 3), window)).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("_t", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    measured = worded.select(
        *names, "_w", windows.alias("_h"), lines.alias("_l"),
        F.length(F.array_join("_w", "")).cast("long").alias("word_chars"), F.regexp_count("_t", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    # windows in order of their hash, so that equal ones are neighbours; skipped where all are different
    placed = F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_h")) < F.size("_h")
    measured = measured.withColumn("_s", F.when(repeats, placed))
    again = F.filter("_s", lambda x, k: (x["h"] == F.get("_s", k + 1)["h"]) | (x["h"] == F.when(k > 0, F.get("_s", k - 1))["h"]))
    measured = measured.withColumn("_p", F.sort_array(F.transform(again, lambda x: x["i"])))
    covered = F.aggregate(F.transform("_p", lambda p, k: F.least(F.lit(3), F.coalesce(F.get("_p", k + 1) - p, F.lit(3)))), F.lit(0), lambda a, b: a + b)
    return measured.select(
        *names, F.size("_w").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"), F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """host, n_texts, n_failed, shrunk_rate, distrusted for each value of `host`, from the boolean column `failed`.

    The prior is Beta(a, b) with the mean and variance of the hosts' rates. A null host counts as a host of its own.
    """
    rates = stage(measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_texts"), F.count_if("failed").alias("n_failed")), "hosts")
    rate = F.col("n_failed") / F.col("n_texts")
    mean, spread, within = rates.agg(F.sum("n_failed") / F.sum("n_texts"), F.var_pop(rate), F.avg(rate * (1 - rate) / F.col("n_texts"))).first()
    mean, between = min(max(mean or 0.0, 1e-6), 1 - 1e-6), max((spread or 0.0) - (within or 0.0), 1e-6)
    weight = min(max(mean * (1 - mean) / between - 1, 2.0), 1e6)
    shrunk = (F.col("n_failed") + F.lit(mean * weight)) / (F.col("n_texts") + F.lit(weight))
    return rates.withColumn("shrunk_rate", shrunk).withColumn("distrusted", F.col("shrunk_rate") > DISTRUST)


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row per text: doc_id, source, its measures, base_failed, soft_failed, shrunk_rate and kept.

    base_failed: fewer than 50 words, or over half of them in repeated windows; such a text goes. soft_failed: an
    average word outside 2 to 15 characters, a symbol for every ten words or more, or a third of the lines repeated;
    such a text goes only if its host is distrusted. Needs doc_id, text and source; other columns are ignored.
    """
    n = F.greatest("n_words", F.lit(1))
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    soft = ~(F.col("word_chars") / n).between(2, 15) | (10 * F.col("n_symbols") >= n) | (3 * F.col("n_dup_lines") >= F.col("n_lines"))
    lines = F.greatest(F.size(F.split("text", "\n")), F.lit(1)).alias("n_lines")
    measured = text_measures(documents.select("doc_id", "source", "text", lines))
    measured = measured.drop("text").withColumn("base_failed", base).withColumn("soft_failed", soft)
    measured = stage(measured.withColumn("failed", F.col("base_failed") | F.col("soft_failed")), "measures")
    hosts = host_verdicts(measured).select("host", "shrunk_rate", "distrusted")
    judged = measured.join(hosts, F.col("source").eqNullSafe(F.col("host")), "left")
    kept = ~F.col("base_failed") & ~(F.col("soft_failed") & F.col("distrusted"))
    return judged.withColumn("kept", kept).drop("host", "failed", "distrusted", "n_lines")
