"""Quality rules: fixed limits on each text, then robust outliers among the documents of a language and source.

Four statistics of a text make its vector. For every language and source, the
mean and covariance are those of the three quarters of the documents whose
covariance has the smallest determinant, so junk doesn't shift them, however much
there is up to a quarter. They are found by concentration steps: estimate, keep
the nearest documents, estimate again. A document whose Mahalanobis distance is
too large is dropped. Everything is a DataFrame expression.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.storage import new_run_dir, stage
from ledgerlens.sources.tables import table_path

BLANKS = "\t\n\x0b\f\r "
SYMBOLS = "#*$%&|<>"
#: Words repeat if a window of so many words does.
WINDOW = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: The smallest standard deviations taken for the vector's four values. Many texts have no symbol and no repeated
#: line at all, and the first one isn't an outlier for that.
SPREADS = (0.05, 0.05, 0.03, 0.15)
#: Share of the documents that the estimates rest on, and the factor that makes up for the narrower spread of these.
CORE = 0.75
CORE_FACTOR = 1.49
#: Largest squared distance: one of 10,000 documents of four normal values is beyond it.
MAX_DISTANCE = 23.5
#: Sources with fewer documents in a language are estimated together.
MIN_DOCUMENTS = 100
#: Steps from every start, and the smallest gain (of the logarithm of the determinant) worth another step.
FIRST_STEPS = 2
MIN_GAIN = 1e-3

CELL = ["cell_lang", "cell_source"]
VALUES = ["letters", "symbols", "lines", "repeats"]
N = len(VALUES)


def split_words(text: Column) -> Column:
    """The stretches of a text between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def repeated_words(words: DataFrame) -> DataFrame:
    """Replace the array ``words`` by ``n_repeat_words``, the words in windows of ``WINDOW`` words that occur twice or more."""
    others = [c for c in words.columns if c != "words"]
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    hashes = words.select(*others, F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW)))).alias("hashes"))
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    windows = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    windows = hashes.select(*others, F.when(repeats, windows).alias("windows"))
    again = F.filter("windows", lambda w, i: (w["hash"] == F.get("windows", i - 1)["hash"]) | (w["hash"] == F.get("windows", i + 1)["hash"]))
    found = windows.select(*others, F.sort_array(F.transform(again, lambda w: w["at"])).alias("at"))
    covered = F.transform("at", lambda a, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - a, F.lit(WINDOW))))
    return found.select(*others, F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0)).alias("n_repeat_words"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, source, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) of every text; NULL has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    chars = F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars")
    symbols = (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols")
    split = docs.select("doc_id", "source", "lang", chars, symbols, lines.alias("lines"), split_words(text).alias("words"))
    repeated = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")
    return repeated_words(split.select("doc_id", "source", "lang", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols", repeated, "words"))


def vector() -> list[Column]:
    """Letters a word, and symbols, repeated lines and repeated words a word, on scales that make usual texts roughly normal."""
    share = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    values = F.log(share("word_chars")), F.log1p(share("n_symbols")), F.sqrt(share("n_dup_lines")), F.sqrt(share("n_repeat_words"))
    return [v.alias(name) for v, name in zip(values, VALUES, strict=True)]


def assign_cells(docs: DataFrame) -> DataFrame:
    """(lang_key, source_key) of ``docs`` with the cell that each is estimated in.

    Small sources share a cell with the others of their language, and if that is small too, with those of other languages.
    """
    sizes = docs.groupBy("lang_key", "source_key").agg(F.count("*").alias("n"))
    large = F.col("n") >= MIN_DOCUMENTS
    rest = sizes.where(~large).groupBy("lang_key").agg(F.sum("n").alias("rest"))
    lang = F.when(large | (F.col("rest") >= MIN_DOCUMENTS), F.col("lang_key")).otherwise("*")
    return sizes.join(rest, "lang_key", "left").select("lang_key", "source_key", lang.alias("cell_lang"), F.when(large, F.col("source_key")).otherwise("*").alias("cell_source"))


def distance() -> Column:
    """Squared Mahalanobis distance of a vector from the center, by the inverse factor of the covariance matrix."""
    rows = [reduce(Column.__add__, (F.col(f"f{i}{j}") * (F.col(VALUES[j]) - F.col(f"m{j}")) for j in range(i + 1))) for i in range(N)]
    return reduce(Column.__add__, (row * row for row in rows))


def factorise(moments: DataFrame) -> DataFrame:
    """Replace covariances ``c{i}{j}`` by the inverse ``f{i}{j}`` of their Cholesky factor, and add ``log_det``."""
    for i in range(N):
        for j in range(i + 1):
            inner = reduce(Column.__sub__, (F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.col(f"c{i}{j}"))
            moments = moments.withColumn(f"l{i}{j}", F.sqrt(inner) if i == j else inner / F.col(f"l{j}{j}"))
    for i in range(N):
        moments = moments.withColumn(f"f{i}{i}", 1 / F.col(f"l{i}{i}"))
        for j in range(i):
            inner = reduce(Column.__add__, (F.col(f"l{i}{k}") * F.col(f"f{k}{j}") for k in range(j, i)))
            moments = moments.withColumn(f"f{i}{j}", -inner / F.col(f"l{i}{i}"))
    log_det = reduce(Column.__add__, (2 * F.log(f"l{i}{i}") for i in range(N)))
    return moments.withColumn("log_det", log_det).select(*CELL, "start", *estimate_columns())


def estimate_columns() -> list[str]:
    return [*(f"m{i}" for i in range(N)), *(f"f{i}{j}" for i in range(N) for j in range(i + 1)), "log_det"]


def first_guesses(vectors: DataFrame) -> DataFrame:
    """Starts for every cell: near the median in all values, and in each one alone."""
    medians = vectors.groupBy(*CELL).agg(*(F.percentile_approx(v, 0.5).alias(f"m{i}") for i, v in enumerate(VALUES)))
    started = medians.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(N))))
    factors = [
        (F.when(F.col("start").isin(i, N), 1 / SPREADS[i]).otherwise(0.0) if i == j else F.lit(0.0)).alias(f"f{i}{j}") for i in range(N) for j in range(i + 1)
    ]
    return started.select(*CELL, "start", *(f"m{i}" for i in range(N)), *factors, F.lit(float("inf")).alias("log_det"))


def concentrate(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimate each cell anew from the documents nearest to its center."""
    measured = vectors.join(estimates, CELL).withColumn("d", distance()).select(*CELL, "start", *VALUES, "d")
    limits = measured.groupBy(*CELL, "start").agg(F.percentile_approx("d", CORE).alias("limit"))
    nearest = measured.join(limits, [*CELL, "start"]).where(F.col("d") <= F.col("limit"))
    means = [F.avg(v).alias(f"m{i}") for i, v in enumerate(VALUES)]
    covariances = [
        (CORE_FACTOR * F.covar_pop(VALUES[i], VALUES[j]) + (SPREADS[i] ** 2 if i == j else 0)).alias(f"c{i}{j}") for i in range(N) for j in range(i + 1)
    ]
    return factorise(nearest.groupBy(*CELL, "start").agg(*means, *covariances))


def better(estimates: DataFrame) -> DataFrame:
    """Of all estimates of a cell the one with the smallest determinant."""
    columns = ["start", *estimate_columns()]
    return estimates.groupBy(*CELL).agg(F.min_by(F.struct(*columns), F.struct("log_det", "start")).alias("e")).select(*CELL, "e.*")


def estimate(vectors: DataFrame, run_dir: str) -> DataFrame:
    """Robust mean and covariance of every cell."""
    guesses = stage(first_guesses(vectors), f"{run_dir}/start")
    for step in range(FIRST_STEPS):
        guesses = stage(concentrate(vectors, guesses), f"{run_dir}/first-{step}")
    best = stage(better(guesses), f"{run_dir}/best")
    for step in count():
        new = stage(better(best.union(concentrate(vectors, best))), f"{run_dir}/step-{step}")
        gained = best.select(*CELL, F.col("log_det").alias("before")).join(new, CELL).where(F.col("before") - F.col("log_det") > MIN_GAIN)
        best = new
        if gained.isEmpty():
            return best


def judge_quality(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every text of (doc_id, source, lang, text).

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words, NULL and empty
    ones included, and those whose words are repeated by more than
    ``MAX_REPEATED_PERCENT``. ``distance`` is how far the others are from their
    language and source; they are ``kept`` up to ``MAX_DISTANCE``. A NULL language
    or source is one of its own. Repeated rows are judged one by one. Other
    columns are not returned.
    """
    run_dir = new_run_dir(docs.sparkSession, "quality-rules")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    keys = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(f"{c}_key") for c in ("lang", "source")]
    judged = stage(text_statistics(docs).withColumn("base_failed", failed).select("*", *keys), f"{run_dir}/statistics")
    usable = judged.where("not base_failed")
    cells = stage(assign_cells(usable), f"{run_dir}/cells")
    vectors = stage(usable.join(cells, ["lang_key", "source_key"]).select(*CELL, *vector()), f"{run_dir}/vectors")
    estimates = cells.join(estimate(vectors, run_dir), CELL).drop(*CELL, "start", "log_det")
    measured = judged.join(estimates, ["lang_key", "source_key"], "left").select("*", *vector())
    measured = measured.withColumn("distance", F.when(~F.col("base_failed"), distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= MAX_DISTANCE)
    return measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce(kept, F.lit(False)).alias("kept"), "distance")


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics of every document, and whether it is kept."""
    return judge_quality(spark.read.parquet(table_path(data_dir, "documents")))
