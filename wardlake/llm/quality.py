"""Quality rules for documents.

A table of thresholds is compiled into one projection of built-in functions:
text measures, their ratios, and a verdict per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.common import read_table

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "on", "are", "this", "be", "by", "it", "as", "at",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "est", "pour", "par", "sur", "pas",
    "der", "die", "das", "und", "ein", "eine", "ist", "nicht", "mit", "von", "zu", "den", "dem", "auf", "für", "sich",
    "el", "los", "las", "del", "y", "en", "por", "con", "para", "se", "su", "una", "como",
]

# Ratio, its measure over the measure it is divided by, and the values allowed.
# The bounds leave prose of any length alone and fall on tables, markup, keyword
# lists and shouted text.  Texts in other scripts than the stop words have no
# stop-word ratio, and a rule without a ratio does not apply.
THRESHOLDS = [
    ("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    ("symbol_ratio", "n_symbols", "n_words", 0.0, 0.1),
    ("stop_word_ratio", "n_stop_words", "n_words", 0.02, 1.0),
    ("exclamation_ratio", "n_exclamations", "n_words", 0.0, 0.5),
    ("duplicate_line_ratio", "n_dup_lines", "n_lines", 0.0, 0.3),
]
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def _count_chars(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"[{chars}]+", ""))


def _latin(text: Column, word_chars: Column) -> Column:
    """Whether fewer than half of the characters need more than one byte of
    UTF-8, as accents in Latin script do."""
    return 2 * (F.octet_length(text) - F.length(text)) <= word_chars


def _repeated_words(docs: DataFrame) -> DataFrame:
    """``n_repeat_words``: words inside windows of eight words that occur twice
    or more in their text.  Windows are compared by 64-bit hashes; texts
    without a repeated window skip the search for its places."""
    docs = docs.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    windows = F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))
    docs = docs.withColumn("hashes", F.transform(F.slice("word_hashes", F.lit(1), windows), lambda h, i: F.xxhash64(
        h, *[F.get(F.col("word_hashes"), i + k) for k in range(1, WINDOW)]))).drop("word_hashes")
    repeats = F.size(F.array_distinct("hashes")) < F.size("hashes")
    docs = docs.withColumn("sorted", F.when(repeats, F.sort_array(
        F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    pairs = F.zip_with("sorted", F.slice("sorted", F.lit(2), F.size("sorted")),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    covered = F.aggregate(
        places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, i: F.struct((i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")),
        lambda a: a["n"])
    return docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("hashes", "sorted")


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules refer to, of each whole text."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"),
                       F.array_remove(F.split(text, "[ \\t-\\r]+"), "").alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(SPACE)) != "").alias("lines"))
    docs = _repeated_words(docs.withColumn("word_chars", F.length(F.array_join("words", ""))))
    return docs.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.col("word_chars").cast("long").alias("word_chars"),
        _count_chars(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", F.size("lines").cast("long").alias("n_lines"),
        _count_chars(F.col("text"), "!").cast("long").alias("n_exclamations"),
        F.when(_latin(F.col("text"), F.col("word_chars")), F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long")).alias("n_stop_words"))


def apply_rules(docs: DataFrame, thresholds: list[tuple[str, str, str, float, float]] = THRESHOLDS) -> DataFrame:
    """Measures, ratios, ``base_failed`` (too short or too repetitive) and
    ``kept`` for each document.

    A null or empty text has no words and fails.  Repeated rows are judged
    alike, null ids are kept, other columns are ignored, and an empty table
    gives an empty result.
    """
    measured = measure(docs)
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    ratios = [(F.col(part) / F.greatest(F.col(whole), F.lit(1))).alias(name) for name, part, whole, _, _ in thresholds]
    kept = ~F.col("base_failed")
    for name, _, _, low, high in thresholds:
        kept &= F.coalesce(F.col(name).between(low, high), F.lit(True))
    return measured.select("*", *ratios, base_failed.alias("base_failed")).withColumn("kept", kept)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    return apply_rules(read_table(spark, data_dir, "documents"))
