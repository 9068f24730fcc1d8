"""Document quality rules: fixed limits on simple counts, then robust outliers among what passes.

Each document's statistics form a short vector. For every language and source
the minimum-covariance-determinant estimate describes the half of its documents
that lie closest together, so junk can't hide by being common; a document too
far from it (Mahalanobis distance) is rejected. All of it is DataFrame work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from stormpanel.llm.frames import read_table, written

SPACE = r"[ \x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
# Largest part of a document's words, in percent, that may lie in repeated windows.
MOST_REPEATED = 30
# A language and source with fewer documents than this is estimated together with the others of its language, and a
# language with fewer with all such.
LEAST_CELL = 200
# Fewer documents than this say nothing about what is usual: all are kept.
LEAST_ESTIMATE = 40
# Statistics, and the standard deviation that each is granted at least: many are constant in clean text, where one
# symbol or one repeated line must not reject a document.
FEATURES = {"symbol_share": 0.04, "word_length": 0.06, "repeat_share": 0.15, "dup_line_share": 0.15}
# Word lengths scatter more in short texts; from this many words on they count in full.
FULL_WEIGHT_WORDS = 200
# Squared distances beyond this have a chance of one in a million under four normal statistics.
CUTOFF = 33.4
# Variance of a normal sample over that of its closest half, for four statistics.
HALF_SAMPLE = 2.11
STEPS = 4


def text_statistics(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of the whole text; null is empty."""
    text = F.coalesce("text", F.lit(""))
    words = documents.withColumns({
        "_words": F.array_remove(F.split(text, SPACE), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \x09-\x0D]")),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long")})
    windows = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))})
    # Sorted by hash, equal windows are neighbours; texts without any skip the sort.
    ordered = windows.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    hash_at = lambda j: F.get(F.col("_sorted"), j)["h"]
    repeated = ordered.withColumn("_starts", F.sort_array(F.filter(F.transform(
        "_sorted", lambda x, j: F.when(x["h"].eqNullSafe(hash_at(j + 1)) |
                                       x["h"].eqNullSafe(hash_at(j - 1)), x["i"])),
        lambda i: i.isNotNull())))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(a["end"], i)).alias("n"), (i + WINDOW).alias("end")))
    return repeated.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")) \
        .drop("_words", "_lines", "_windows", "_sorted", "_starts")


def _with_factor(estimates: DataFrame, scale: float) -> DataFrame:
    """Add the Cholesky factor (l_i_j) of scale * covariance + least variances, and its log determinant."""
    floors = list(FEATURES.values())
    for i in range(len(floors)):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j),
                          F.col(f"c_{i}_{j}") * scale + (floors[i] ** 2 if i == j else 0.0))
            estimates = estimates.withColumn(f"l_{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}"))
    return estimates.withColumn("spread", reduce(
        lambda a, i: a + F.log(F.col(f"l_{i}_{i}")), range(len(floors)), F.lit(0.0)))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's statistics from the estimate joined to it."""
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * solved[k], range(i), F.col(name) - F.col(f"m_{i}"))
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return reduce(lambda a, y: a + y * y, solved, F.lit(0.0))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates for each `cell`: mean m_i, factor l_i_j of the covariance.

    Two starts, the medians with quartile ranges and the plain moments, are each improved by keeping the closest half
    and estimating again; the smaller determinant wins.
    """
    names = list(FEATURES)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    moments = [F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)] + \
              [F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs]
    quartiles = rows.groupBy("cell").agg(*(F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names))
    middle = quartiles.select("cell", F.lit(0).alias("start"), *(F.col(n)[1].alias(f"m_{i}") for i, n in enumerate(names)),
                              *(F.pow((F.col(names[i])[2] - F.col(names[i])[0]) / 1.349, 2).alias(f"c_{i}_{j}")
                                if i == j else F.lit(0.0).alias(f"c_{i}_{j}") for i, j in pairs))
    plain = rows.groupBy("cell").agg(*moments).withColumn("start", F.lit(1))
    found = written(_with_factor(middle.unionByName(plain), 1.0), "estimates")
    for _ in range(STEPS):
        near = rows.join(found, "cell").select("cell", "start", *names, _distance().alias("distance"))
        half = near.groupBy("cell", "start").agg(F.percentile_approx("distance", 0.5).alias("half"))
        closest = near.join(half, ["cell", "start"]).where("distance <= half")
        found = written(_with_factor(closest.groupBy("cell", "start").agg(*moments), 1.0), "estimates")
    best = found.groupBy("cell").agg(F.min_by(F.struct(*found.columns[2:]), "spread").alias("best"))
    columns = [c for c in found.columns[2:] if c[:2] in ("m_", "c_")]
    return written(_with_factor(best.select("cell", *(F.col("best")[c].alias(c) for c in columns)), HALF_SAMPLE),
                   "estimates")


def judge_documents(documents: DataFrame, carry: list[str]) -> DataFrame:
    """For every row of `documents` (text, lang, source): `row` with the columns to carry, counts, base_failed, kept.

    Null texts are empty and fail the base rules. Null languages and sources are groups like others; groups too small
    to estimate join larger ones. Repeated rows are judged alike, and an empty table gives no rows.
    """
    # JSON labels keep null groups apart from all others and can be joined on.
    packed = documents.select(F.struct(*carry).alias("row"), "text", F.to_json(F.struct("lang")).alias("language"),
                              F.to_json(F.struct("lang", "source")).alias("source"))
    stats = text_statistics(packed).drop("text")
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    stats = written(stats.withColumns({
        "base_failed": base,
        "symbol_share": F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))),
        "word_length": F.log(F.greatest("word_chars", F.lit(1)) / F.greatest("n_words", F.lit(1))),
        "repeat_share": F.sqrt(F.col("n_repeat_words") / F.greatest("n_words", F.lit(1))),
        "dup_line_share": F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)))}), "quality")
    passed = stats.where("NOT base_failed")
    sizes = passed.groupBy("language", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < LEAST_CELL
    by_language = sizes.where(small).groupBy("language").agg(F.sum("n").alias("n_language"))
    cells = written(sizes.join(by_language, "language", "left").select("source", F.when(~small, F.col("source")).when(
        F.col("n_language") >= LEAST_CELL, F.col("language")).otherwise("").alias("cell")), "cells")
    in_cell = stats.join(cells, "source", "left")
    usual = written(in_cell.where("NOT base_failed").groupBy("cell").agg(
        F.percentile_approx("word_length", 0.5).alias("usual_length"), F.count("*").alias("cell_rows")), "cells")
    weight = F.sqrt(F.least(F.col("n_words"), F.lit(FULL_WEIGHT_WORDS)) / FULL_WEIGHT_WORDS)
    rows = in_cell.join(usual, "cell", "left") \
        .withColumn("word_length", (F.col("word_length") - F.col("usual_length")) * weight)
    estimates = robust_estimates(rows.where(f"NOT base_failed AND cell_rows >= {LEAST_ESTIMATE}")
                                 .select("cell", *FEATURES))
    near = F.coalesce(_distance() <= CUTOFF, F.lit(True))
    return rows.join(estimates, "cell", "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", (~F.col("base_failed") & near).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdict of every landed document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), carry=["doc_id"])
    return judged.select("row.doc_id", *judged.columns[1:])


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The rows of `documents` that pass, with their own columns."""
    return judge_documents(documents, carry=documents.columns).where("kept").select("row.*")
