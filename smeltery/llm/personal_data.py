"""Personal data in texts: validated formats, and further spans chosen by boosted trees.

Mail addresses, IP addresses, card numbers and phone numbers are found by
pattern and checked. Two loose patterns propose further candidates: long
strings that hold digits, and long numbers in groups. Boosted trees judge
a candidate by its shape and by what stands before it. All of it is
Spark expressions over arrays within the row, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.boosting import Trees, fit

# A match begins where the last one ended or where its first run begins: from
# inside a run it could only fail again, at a cost that grows with the run's square.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PROPOSED = {
    "secret": r"(?:\G|(?<![A-Za-z0-9_/+-]))(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+",
    "number": r"(?:\G|(?<![0-9]))[0-9]++(?:[ ./-][0-9]++)*+",
}
KINDS = [*FORMATS, *PROPOSED]
# Names that a value is given by where it is secret or personal, right before it.
NAMED = r"(?i)(token|secret|password|passwd|api_?key|access_?key|ssn|iban|passport)\W{0,4}$"
BEFORE = 24
SPANS = "array<struct<kind:int,start:int,end:int,found:string,before:string>>"
# Spans handled at a time; work on a text with n spans grows with n * BLOCK + (n / BLOCK) ** 2.
BLOCK = 32
# A candidate is chosen from this share of true ones on, on candidates held back from the fit.
PRECISION = 0.95
SHAPES = ["length", "digit_share", "upper_share", "groups", "hex_share", "distinct_share", "quoted", "assigned", "after_word"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body or its inner functions use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column, body: Callable[[Column], Column], times: int = 1) -> Column:
    """``body`` of each block of an array, so that no step copies or searches the whole of it.
    Blocks are ``times`` as large where each one costs a walk through the text."""
    def cut(whole: Column, size: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(whole), F.lit(size)), lambda i: F.slice(whole, i + 1, F.lit(size)))

    # A slice copies the array it is taken from, so small blocks are cut from larger ones.
    size = times * BLOCK
    parts = _let(items, lambda whole: F.flatten(F.transform(cut(whole, 64 * size), lambda large: cut(large, size))))
    return F.transform(F.filter(parts, lambda part: F.size(part) > 0), body)


def _spans(kind: str, pattern: str) -> Column:
    """Start, end and text of every match in code points, with what stands before it."""
    parts, found = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["part"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("found"), F.right(pair["part"], F.lit(BEFORE)).alias("before"))
        return F.struct(end.alias("at"), F.when(pair["found"].isNull(), state["out"]).otherwise(F.concat(state["out"], F.array(span))).alias("out"))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["out"], lambda x: F.struct(x["kind"].alias("kind"), (x["start"] + by).alias("start"), (x["end"] + by).alias("end"), x["found"].alias("found"), x["before"].alias("before")))

    # An aggregate copies its state at each step, so across blocks it carries only where each one begins.
    start = lambda out: F.struct(F.lit(0).alias("at"), F.array().cast(out).alias("out"))
    begins = lambda blocks: F.aggregate(blocks, start("array<int>"), lambda state, block: F.struct(
        (state["at"] + block["at"]).alias("at"), F.concat(state["out"], F.array(state["at"])).alias("out")), lambda state: state["out"])
    found_in = _blocks(F.arrays_zip(parts.alias("part"), found.alias("found")), lambda block: F.aggregate(block, start(SPANS), step))
    return _let(found_in, lambda blocks: F.flatten(F.zip_with(blocks, begins(blocks), moved)))


def _apart(spans: Column, others: Column) -> Column:
    """The spans that touch none of the others. Blocks are compared by their bounds first, then spans within those that meet."""
    meet = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])
    bounded = lambda items: _blocks(items, lambda block: F.struct(
        F.array_min(F.transform(block, lambda y: y["start"])).alias("start"), F.array_max(F.transform(block, lambda y: y["end"])).alias("end"), block.alias("spans")))

    def free(part: Column, blocks: Column) -> Column:
        return _let(F.filter(blocks, lambda block: meet(part, block)), lambda near: F.filter(
            part["spans"], lambda x: ~F.exists(near, lambda block: meet(x, block) & F.exists(block["spans"], lambda y: meet(x, y)))))

    return _let(bounded(others), lambda blocks: F.flatten(F.transform(bounded(spans), lambda part: free(part, blocks))))


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base``, the validated spans, and ``loose``, the candidates that touch none of them."""
    none = F.array().cast(SPANS)
    worth = {"email": F.contains("text", F.lit("@")), "ip": F.col("digits"), "card": F.col("digits"), "phone": F.contains("text", F.lit("+")), "secret": F.col("digits"), "number": F.col("digits")}
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("digits", F.rlike("text", F.lit("[0-9]")))
    rows = rows.select("*", *[F.when(worth[kind], _spans(kind, pattern)).otherwise(none).alias(kind) for kind, pattern in {**FORMATS, **PROPOSED}.items()])
    valid = [F.filter(kind, lambda x: _valid(kind, x["found"])) for kind in FORMATS]
    rows = rows.select("row", F.concat(*valid).alias("base"), F.concat("secret", F.filter("number", lambda x: F.length(x["found"]) >= 7)).alias("loose"))
    free = F.when((F.size("base") > 0) & (F.size("loose") > 0), _apart(F.col("loose"), F.col("base"))).otherwise(F.col("loose"))
    return rows.select("row.*", "base", free.alias("loose"))


def _shape(span: Column) -> list[Column]:
    found, n = span["found"], F.length(span["found"])
    share = lambda pattern: F.regexp_count(found, F.lit(pattern)) / n
    return [x.cast("double") for x in (
        n, share("[0-9]"), share("[A-Z]"), F.regexp_count(found, F.lit("[ ./-]")), share("[0-9A-Fa-f]"), F.size(F.array_distinct(F.split(found, ""))) / n,
        F.rlike(span["before"], F.lit("[\"']$")).cast("int"), F.rlike(span["before"], F.lit(r"[=:]\W{0,3}$")).cast("int"), F.rlike(span["before"], F.lit(r"\w\W{0,4}$")).cast("int"))]


def _rounded(shape: list[Column]) -> list[Column]:
    """Shapes rounded up, shares to sixteenths and counts to even numbers or powers of two.

    So they take few different values, however many candidates there are. A tree that splits
    at rounded values sends a shape and its rounded form the same way.
    """
    count = lambda x: F.when(x <= 32, F.ceil(x / 2) * 2).otherwise(F.pow(F.lit(2), F.ceil(F.log2(x))))
    return [(count(x) if name in ("length", "groups") else F.ceil(x * 16) / 16).cast("double").alias(name) for name, x in zip(SHAPES, shape, strict=True)]


def learn(docs: DataFrame) -> tuple[Trees, float]:
    """Trees and the log-odds from which a candidate is chosen.

    Learned from the candidates of all documents, counted by their rounded shapes. A candidate counts as true
    where a name such as "token" or "password" stands before it, and card numbers that passed their check count too; all
    others, failed card numbers among them, count as false. The trees see only shape and punctuation, so they also
    find values without such a name. If no threshold is precise enough, nothing is chosen.
    """
    cards = F.filter("base", lambda x: x["kind"] == KINDS.index("card"))
    # An outer explode, as Spark would put a filter with all of the search in it before a plain one.
    some = with_spans(docs.select("doc_id", "text")).select(F.coalesce(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0, F.lit(False)).alias("held"), F.explode_outer(F.concat(cards, "loose")).alias("x"))
    label = ((F.col("x.kind") == KINDS.index("card")) | F.rlike("x.before", F.lit(NAMED))).cast("int").alias("label")
    counted = some.where("x is not null").select(*_rounded(_shape(F.col("x"))), label, "held").groupBy(*SHAPES, "label", "held").count()
    found = sorted(tuple(r) for r in counted.collect())
    table = np.array(found, float).reshape(len(found), len(SHAPES) + 3)
    shapes, label, held, n = table[:, :len(SHAPES)], table[:, -3], table[:, -2] == 1, table[:, -1]
    trees = fit(shapes[~held], label[~held], trees=12, depth=3, weight=n[~held])
    order = np.argsort(-trees.margin(shapes[held]), kind="stable")
    margin, true, all_ = trees.margin(shapes[held])[order], np.cumsum((label * n)[held][order]), np.cumsum(n[held][order])
    last = np.append(margin[1:] != margin[:-1], True)[:len(margin)]  # candidates of equal log-odds are chosen together
    good = margin[last & (true >= PRECISION * all_)]
    return trees, float(good.min()) - 1e-9 if len(good) and true[-1] else float("inf")


def find(docs: DataFrame) -> DataFrame:
    """The rows with ``base`` and ``added``: arrays of kind, start, end (exclusive) and text, by kind and start.

    Null and empty texts have no spans. Added spans never touch a validated one, nor each other.
    """
    trees, least = learn(docs)
    rows = with_spans(docs)
    if not np.isfinite(least):
        return rows.withColumn("added", F.filter("loose", lambda x: F.lit(False))).drop("loose")
    chosen = F.filter("loose", lambda x: _let(F.array(*_shape(x)), lambda shape: trees.column([F.get(shape, F.lit(i)) for i in range(len(SHAPES))])) >= least)
    rows = rows.withColumn("chosen", F.when(F.size("loose") > 0, chosen).otherwise(F.col("loose")))
    secrets, numbers = [F.filter("chosen", lambda x: x["kind"] == KINDS.index(kind)) for kind in PROPOSED]
    first = F.when(F.size("chosen") > 1, F.concat(secrets, _apart(numbers, secrets))).otherwise(F.col("chosen"))
    return rows.withColumn("added", first).drop("loose", "chosen")


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    rows = find(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")).drop("text")
    counts = [F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(FORMATS)]
    return rows.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.concat("base", "added")).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind, such as ``[EMAIL]``; ``n_chars`` follows where it exists.

    Where spans of two kinds overlap, the one that begins first is replaced, and of the other what is left of it.
    """
    rows = find(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), "doc_id", "text"))
    order = F.array_sort(F.transform(F.concat("base", "added"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    rows = rows.withColumn("order", order)
    marks = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])

    def clean(section: Column, first: Column, block: Column) -> Column:
        """The text from ``first`` to the end of a block's last span, with its spans replaced."""
        def step(state: Column, x: Column) -> Column:
            gap = F.when(x["start"] > state["at"], F.substring(section, state["at"] - first + 1, x["start"] - state["at"])).otherwise("")
            return F.struct(F.greatest(state["at"], x["end"]).alias("at"), F.when(x["end"] > state["at"], F.concat(state["out"], gap, F.get(marks, x["kind"]))).otherwise(state["out"]).alias("out"))
        return F.aggregate(block, F.struct(first.alias("at"), F.lit("").alias("out")), step)

    def join(state: Column, block: Column) -> Column:
        reach = F.greatest(state["at"], F.array_max(F.transform(block, lambda x: x["end"])))
        done = _let(F.substring("text", state["at"] + 1, reach - state["at"]), lambda section: clean(section, state["at"], block))
        return _let(done, lambda x: F.struct(x["at"].alias("at"), F.concat(state["out"], F.array(x["out"])).alias("out")))

    new = F.aggregate(_blocks(F.col("order"), lambda block: block, times=16), F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")), join,
                      lambda state: F.concat(F.array_join(state["out"], ""), F.substring("text", state["at"] + 1, F.length("text"))))
    rows = rows.withColumn("clean", F.when(F.size("order") > 0, new).otherwise(F.col("text")))
    same = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return rows.select(*[same.get(c, F.col(f"whole.`{c}`")).alias(c) for c in docs.columns])
