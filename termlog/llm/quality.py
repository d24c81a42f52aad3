"""Quality rules with cut-offs whose false rejections are bounded.

Every document is measured by a few ratios. Their cut-offs are chosen on labelled documents
from one series that goes from loose to strict in fixed steps: an exact binomial test shows,
at the wanted confidence, that a step rejects no more than the allowed share of good documents,
and the series stops at the first step that fails. Since the order is fixed beforehand, no
confidence is lost to the number of steps. Each stratum (language) has its own cut-offs, and
the allowed error is shared out over the strata, so all the bounds hold together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from termlog.operators.barrier import evaluate_once
from termlog.session import fresh_work_dir
from termlog.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
#: The loosest and the strictest cut-off of each ratio.
RULES = {"symbol_ratio": (0.5, 0.01), "repeat_ratio": (0.3, 0.1), "dup_line_ratio": (0.9, 0.2)}
STEPS = 20


def cut_at(rule: str, step: int) -> float:
    """The cut-off of a rule at a step of the series, by equal factors."""
    loose, strict = RULES[rule]
    return loose * (strict / loose) ** (step / (STEPS - 1))


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")


def measure(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to ``docs``.

    A null text counts as empty, and an empty text measures 0 everywhere. Repeated
    words are those inside any window of eight words that stands in the text twice.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (docs.withColumn("_hashes", F.transform(words(text), lambda w: F.xxhash64(w)))
                .withColumn("_lines", lines))
    span, wide = 1, F.col("_hashes")
    while span < WINDOW:  # each pass doubles the words that a hash covers
        measured = measured.withColumn("_wide", wide)
        wide = F.zip_with("_wide", F.slice("_wide", span + 1, F.greatest(F.size("_wide"), F.lit(1))),
                          lambda a, b: F.xxhash64(a, b))
        span *= 2
    n_windows = F.greatest(F.size("_hashes") - (WINDOW - 1), F.lit(0))
    measured = measured.withColumn("_wide", F.slice(wide, F.lit(1), n_windows))
    placed = F.sort_array(F.transform("_wide", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    measured = measured.withColumn(
        "_placed", F.when(F.size(F.array_distinct("_wide")) < F.size("_wide"), placed))
    twice = F.filter("_placed", lambda x, i: (F.coalesce(F.get("_placed", i - 1)["h"] == x["h"], F.lit(False))
                                              | F.coalesce(F.get("_placed", i + 1)["h"] == x["h"], F.lit(False))))
    measured = measured.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(F.transform("_starts", lambda p, i: F.least(F.lit(WINDOW), F.get("_starts", i + 1) - p)),
                          F.lit(0), lambda total, n: total + n)
    return evaluate_once(measured.withColumns({
        "n_words": F.size("_hashes").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    }).drop("_hashes", "_lines", "_wide", "_placed", "_starts"))


def ratios(measured: DataFrame) -> DataFrame:
    """Add the ratios that the rules cut, each from 0 to 1."""
    return measured.withColumns({
        "symbol_ratio": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "repeat_ratio": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
        "dup_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k below n * p; exact up to rounding, without underflow on the way."""
    log_mass = (F.aggregate(F.sequence(F.lit(0), k.cast("int")), F.lit(0.0), lambda s, i: s + F.when(
        i > 0, F.log((n - i + 1) / i)).otherwise(0.0)) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def down(s: Column, j: Column) -> Column:
        term = s["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"))

    return F.exp(log_mass) * F.aggregate(F.sequence(F.lit(0), k.cast("int")), start, down)["sum"]


def choose_cutoffs(good: DataFrame, stratum: str = "lang", false_rejection: float = 0.02,
                   confidence: float = 0.95) -> DataFrame:
    """Cut-offs (_stratum and one column per rule) from measured documents labelled good.

    A step's cut-offs hold together: its rejected documents lie above any of them. The error
    ``1 - confidence`` is divided by the number of strata. With 2%, 95% and four strata, about
    220 good documents allow a first step. A stratum whose first step fails has no row. Reads
    one aggregated row per stratum, however many documents there are.
    """
    steps = [F.count_if(F.greatest(*[F.col(rule) - cut_at(rule, i) for rule in RULES]) > 0) for i in range(STEPS)]
    per = good.groupBy(F.col(stratum).alias("_stratum")).agg(F.count("*").alias("n"), F.array(*steps).alias("rejected"))
    allowed = F.lit(1 - confidence) / F.col("n_strata")
    passed = F.transform("rejected", lambda k: (k < F.col("n") * false_rejection) & (
        binomial_cdf(F.least(k, F.floor(F.col("n") * false_rejection)), F.col("n"), false_rejection) <= allowed))
    last = per.join(F.broadcast(per.agg(F.count("*").alias("n_strata")))).select(
        "_stratum", (F.array_position(F.concat(passed, F.array(F.lit(False))), False) - 1).cast("int").alias("n_passed"))
    cuts = {f"{rule}_cut": F.get(F.array(*[F.lit(cut_at(rule, i)) for i in range(STEPS)]), F.col("n_passed") - 1)
            for rule in RULES}
    return last.where("n_passed > 0").withColumns(cuts).drop("n_passed")


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejection: float = 0.02,
                        confidence: float = 0.95, min_words: int = 20, max_repeat_pct: int = 30) -> DataFrame:
    """``docs`` without their text, but with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words or too many repeated ones. ``kept``
    is false for those and for documents above a cut-off of their stratum, learned from
    the rows of ``labels`` (doc_id, quality) with quality 1 that pass the base rule.
    A stratum without enough labels keeps what the base rule keeps. Every text is measured
    once; only the numbers are stored and joined.
    """
    spark = docs.sparkSession
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_pct * F.col("n_words")))
    work = fresh_work_dir(spark, "quality")
    ratios(measure(docs)).withColumn("base_failed", failed).drop("text").write.parquet(work)
    rated = spark.read.parquet(work)
    wanted = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    good = rated.where("not base_failed").select("doc_id", stratum, *RULES).join(wanted, "doc_id", "left_semi")
    cuts = choose_cutoffs(good, stratum, false_rejection, confidence)
    over = F.lit(False)
    for rule in RULES:
        over = over | F.coalesce(F.col(rule) > F.col(f"{rule}_cut"), F.lit(False))
    return (rated.join(cuts, rated[stratum].eqNullSafe(cuts["_stratum"]), "left")
            .withColumn("kept", ~F.col("base_failed") & ~over)
            .drop("_stratum", *[f"{rule}_cut" for rule in RULES]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every row of ``documents``, with cut-offs learned from ``labels``."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return apply_quality_rules(docs, read_table(spark, root, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *RULES)
