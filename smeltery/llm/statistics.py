"""Document statistics as Spark expressions: words, symbols, repeated lines and repeated passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 8
# White space between words, and the symbols that mark up text rather than spell it.
SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = "#*$%&|<>"
MEASURES = ["mean_word_chars", "symbol_share", "repeat_share", "dup_line_share", "upper_share"]


def _paired(rows: DataFrame, column: str, apart: int) -> DataFrame:
    """Replace an array of hashes by the hashes of its pairs of elements ``apart`` places from each other."""
    n = F.size(column) - apart
    return rows.withColumn(column, F.when(n > 0, F.zip_with(F.slice(column, 1, n), F.slice(column, 1 + apart, n), lambda a, b: F.xxhash64(a, b))))


def repeated_words(windows: Column) -> Column:
    """Words inside windows that a text has twice or more, given its window hashes in order.

    Windows are sorted together with their places; those equal to a neighbour
    are repeated. Going through their places in order, each adds the words
    up to the next one. The work is that of a sort, also for a text that only repeats itself.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    struct = F.transform(F.array(placed), lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])))[0]
    places = F.transform(F.array(F.array_sort(F.transform(struct, lambda x: x["i"]))), lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW_WORDS)))), F.lit(0), lambda a, b: a + b))
    return places[0]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a struct ``stats`` to the rows; a null text counts as an empty one.

    The struct holds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words``
    (words in eight-word windows that the text has more than once) and the shares in `MEASURES`.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text.alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0)
    rows = rows.select("row", F.length("text").alias("chars"), F.split("text", r"[ \t\n\x0B\f\r]").alias("parts"), lines.alias("lines"),
                       F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).alias("n_symbols"), F.regexp_count("text", F.lit("[A-Z]")).alias("upper"))
    rows = rows.select("row", "n_symbols", "upper", F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
                       (F.col("chars") - F.size("parts") + 1).alias("word_chars"), F.array_remove("parts", "").alias("words"))
    rows = rows.withColumn("windows", F.transform("words", lambda x: F.xxhash64(x))).withColumn("n_words", F.size("words")).drop("words")
    for apart in (1, 2, 4):
        rows = _paired(rows, "windows", apart)
    repeated = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words(F.col("windows"))).otherwise(0)
    rows = rows.withColumn("n_repeat_words", repeated)
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    counts = [F.col(x).cast("long").alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    shares = [F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_repeat_words") / words,
              F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.col("upper") / chars]
    return rows.select("row.*", F.struct(*counts, *[x.alias(name) for x, name in zip(shares, MEASURES, strict=True)]).alias("stats"))
