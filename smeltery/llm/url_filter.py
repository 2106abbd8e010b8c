"""URL rules and listed URLs behind a blocked Bloom filter, with an exact join for what it passes.

An entry is a host with the beginning of a path, such as ``example.com/en/``. It fits
that host, its subdomains and all paths that begin so. Of every URL, the
host with its parents and the path's beginnings are looked up in the filter, one 64-bit block
each; most are turned away there. Those that pass are joined with the entries, which drops false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Blocks of 64 bits. More entries than about 6 per block let more false hits through to the join, never a wrong verdict.
BLOCKS = 1 << 14
BITS_PER_ENTRY = 4

RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block")]
# Hosts that exist to carry links; their pages' addresses make up the list of unwanted URLs.
LINK_FARMS = r"(^|[.-])(spam|link-?farm|casino)[a-z0-9-]*\."


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty for a null url or one without ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns({"host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower()), "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _block(key: Column) -> Column:
    return F.pmod(key, F.lit(BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_ENTRY):
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(key, 20 + 6 * i).bitwiseAND(F.lit(63)).cast("int")))
    return mask


def bloom_filter(entries: DataFrame) -> Column:
    """The filter over the column ``entry``: an array of `BLOCKS` numbers, 128 KB whatever the number of entries."""
    key = F.xxhash64("entry")
    filled = entries.select(_block(key).alias("block"), _bits(key).alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    blocks = entries.sparkSession.range(BLOCKS).select(F.col("id").cast("int").alias("block")).join(filled, "block", "left")
    return blocks.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")))), lambda x: x["bits"])).scalar()


def judge(pages: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, the longest fitting entry and its verdict, or null and ``allow``.

    ``entries`` has the columns ``entry`` and ``verdict``; of repeated entries "block" holds. A null or broken url has no host and is
    allowed. Every row gives a row; rows with the same page_id and url count as one. Of entries that fit and are equally long, the one with the longer host holds.
    """
    entries = entries.where("entry is not null").groupBy("entry").agg(F.max("verdict").alias("verdict"))
    lengths = F.array_sort(F.collect_set(F.length("entry") - F.instr("entry", "/") + 1))
    lengths = entries.agg(lengths.alias("lengths")).scalar()
    pages = with_parts(pages.select("page_id", "url"))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    begun = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = pages.where("host <> ''").withColumn("lengths", lengths).withColumn("begun", begun).withColumn("part", F.explode(hosts)).select("page_id", "url", F.explode(F.transform("begun", lambda x: F.concat("part", x))).alias("entry"))
    key = F.xxhash64("entry")
    passed = keys.where(F.get(bloom_filter(entries), _block(key)).bitwiseAND(_bits(key)) == _bits(key))
    rank = F.struct(F.length("entry"), F.instr("entry", "/"))
    best = passed.join(entries, "entry").groupBy(F.col("page_id").alias("id"), F.col("url").alias("of")).agg(F.max_by(F.struct("entry", "verdict"), rank).alias("best"))
    found = pages.join(best, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("url") == F.col("of")), "left")
    return found.select("page_id", "host", "path", F.col("best.entry").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def block_listed(judged: DataFrame, listed: DataFrame) -> DataFrame:
    """Block the addresses that no rule fits and that ``listed`` holds, as ``entry``: host and path exactly."""
    listed, key = listed.select("entry").distinct(), F.xxhash64("entry")
    judged = judged.withColumn("entry", F.concat("host", "path"))
    passed = judged.where("rule is null").select("entry").distinct().where(F.get(bloom_filter(listed), _block(key)).bitwiseAND(_bits(key)) == _bits(key))
    hits = passed.join(listed, "entry").withColumn("hit", F.lit(True))
    blocked = F.when(F.col("rule").isNull() & F.col("hit"), "block").otherwise(F.col("verdict"))
    return judged.join(hits, "entry", "left").select("page_id", "host", "path", "rule", blocked.alias("verdict"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on every page's address: by `RULES`, else blocked if it is listed as one of a link farm's."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    farms = with_parts(pages).where(F.rlike("host", F.lit(LINK_FARMS))).select(F.concat("host", "path").alias("entry"))
    rules = spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(entry).alias("entry"), F.lit(verdict).alias("verdict")) for entry, verdict in RULES])))
    return block_listed(judge(pages, rules), farms)
