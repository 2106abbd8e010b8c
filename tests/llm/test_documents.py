"""Operators on documents against brute force, with null, empty, repeated and very long rows."""

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from smeltery.llm import decontamination, near_duplicates, personal_data, quality_rules
from smeltery.llm.statistics import with_statistics
from smeltery.llm.words import words


def test_statistics(docs):
    for row in with_statistics(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.stats[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_separate_poor_texts():
    rng = np.random.default_rng(1)
    table = {"a": rng.random(900), "b": rng.random(900)}
    poor = (table["a"] > 0.8) & (table["b"] <= 0.5)
    rules = quality_rules.learn(table, poor)
    rejected = np.logical_or.reduce([np.logical_and.reduce([c.holds(table) for c in rule]) for rule in rules])
    assert (rejected == poor).mean() > 0.98
    assert quality_rules.learn(table, np.zeros(900, bool)) == []


def test_good_documents_keep_their_columns(spark, docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    kept = quality_rules.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= set(range(60))
    assert quality_rules.good_documents(no_docs, labels).count() == 0


def test_near_duplicate_classes(docs, no_docs):
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    grams = {}
    for row in docs.collect():
        words = re.findall(r"[^\W_]+", (row.text or "").lower())
        grams[row.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}
    for a in grams:
        for b in grams:
            if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                assert found[a] == found[b]
    assert found[1] == 1 and found[2] == 2
    assert near_duplicates.classes(no_docs).count() == 0
    assert near_duplicates.one_per_class(docs).columns == docs.columns


def test_near_copies_that_differ_from_each_other(spark, monkeypatch):
    """Edited copies of one text, most of them only just alike or unlike: every two that share a sketch and are alike are in one class."""
    rng = np.random.default_rng(3)
    base = rng.integers(0, 10**6, 200)
    texts = []
    for _ in range(120):
        own = base.copy()
        own[rng.choice(200, 4, replace=False)] = rng.integers(10**6, 10**7, 4)
        texts.append(" ".join(f"w{x}" for x in own))
    parts = [near_duplicates.shingles(words(np.frombuffer(t.encode(), np.uint8))[2]) for t in texts]
    sketches = [set(near_duplicates.sketch(x).tolist()) for x in parts]
    least = int(np.ceil(0.8 / 1.8 * 2 * 196 - 1e-9))
    links = [(a, b) for a in range(120) for b in range(a) if sketches[a] & sketches[b] and near_duplicates.kept_shingles(parts[a], parts[b], least) >= least]
    want = list(range(120))
    for _ in want:
        for a, b in links:
            want[a] = want[b] = min(want[a], want[b])
    monkeypatch.setattr(near_duplicates, "LEADERS", 4)  # several turns and tiles
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    own = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.classes(own).collect()}
    assert found == dict(enumerate(want))


def test_leaks(spark, docs, no_docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    item = " ".join(texts[3].split(" ")[20:50])
    other = " ".join(texts[7].split(" ")[10:40])
    words = other.split(" ")
    words[4] = words[17] = "reworded"
    benchmark = spark.createDataFrame([(1, item), (2, " ".join(words)), (3, None), (4, "too short"), (5, "nothing of this is said anywhere in any of them at all")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, benchmark).collect()}
    assert found == {(3, 1), (66, 1), (67, 1), (7, 2), (74, 2), (75, 2)}  # the text, its near copy and its exact copy
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.leaks(no_docs, benchmark).count() == 0


def test_reworded_leaks_at_all_offsets(spark):
    """An invented item of 59 words, with a fifth to a third of them changed, begins at every place of a step."""
    rng = np.random.default_rng(4)
    item, texts = [f"w{x}" for x in rng.integers(0, 3000, 59)], []
    for i in range(96):
        own = np.array(item, object)
        own[rng.choice(51, (11, 15, 19)[i % 3], replace=False)] = "other"  # the answer, its last eight words, stays
        texts.append(" ".join([*(f"w{x}" for x in rng.integers(0, 3000, 40 + i // 3)), *own, *(f"w{x}" for x in rng.integers(0, 3000, 90))]))
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == list(range(96))


def test_word_frequencies_count_all_documents(spark):
    docs = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("one word or two").alias("text"))
    terms = decontamination.Terms.of(np.unique(decontamination.items_of([(1, "one word or two more")])[0].words))
    assert sorted(decontamination._frequencies(docs, terms)) == [0, 9000, 9000, 9000, 9000]


# Personal data made up for the test.
PERSONAL = ["a@b.c_d@e.f x@y x@y.z.", "1.2.3.4.5.6.7.8 300.1.1.1 99999999999.1.1.1", "+1 (017) 555-7713 +12 ++49 123 456 789-", "4111 1111 1111 1111, 4111111111111112",
            "é😀 a@b.co 4111-1111-1111-1111", "a" * 300 + "@b.com " + "1" * 400, None, ""]


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, docs):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub("[ -]", "", s)) <= 19 and _luhn(re.sub("[ -]", "", s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    own = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in personal_data.find(own).collect():
        want = [(k, m.start(), m.end()) for k, (pattern, valid) in enumerate(rules.values()) for m in re.finditer(pattern, row.text or "") if valid(m[0])]
        assert [(x.kind, x.start, x.end) for x in row.base] == want
    clean = {r.doc_id: r.text for r in personal_data.redacted(own).collect()}
    assert clean[4] == "é😀 [EMAIL] [CARD]" and clean[6] is None and clean[7] == ""
    assert personal_data.redacted(docs).columns == docs.columns
    assert personal_data.redacted(docs).where(F.col("text").contains("[")).count() == 0


def test_all_candidates_are_learned_from(spark):
    """Invented keys, a third of them named as such; the trees start at the log-odds of all that are not held back."""
    named = F.col("doc_id") % 3 == 0
    docs = spark.range(20000).withColumnRenamed("id", "doc_id").withColumn("text", F.concat(F.when(named, F.lit("token: ")).otherwise("see "), F.lit("abcdefghijklmnopqrst1")))
    true, false = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) != 0).agg(F.count_if(named), F.count_if(~named)).first()
    assert np.isclose(personal_data.learn(docs)[0].base, np.log((true + 0.5) / (false + 0.5)))


def test_dotted_columns_and_repeated_rows(spark, docs):
    """Columns with a dot survive every filter, and of rows with one doc_id one stays."""
    some = docs.where("doc_id < 5").select("doc_id", "text", F.lit(1).alias("a.b"))
    rows = some.union(some.where("doc_id = 3")).union(spark.createDataFrame([(None, "own text", 2)] * 2, some.schema))
    kept = near_duplicates.one_per_class(rows)
    assert kept.columns == some.columns and sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, -1, 0, 1, 2, 3, 4]
    benchmark = spark.createDataFrame([(1, "nothing of this is said anywhere in any of them")], "item_id long, text string")
    clean = decontamination.uncontaminated(rows, benchmark)
    assert clean.columns == some.columns and clean.count() == rows.count()


def test_mail_domain_of_many_parts(spark):
    """An invented address whose domain has 100,000 parts is one span."""
    text = "to a@b" + ".c" * 100_000 + " now"
    row = personal_data.with_spans(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("base.start", "base.end").first()
    assert tuple(row) == ([3], [len(text) - 4])


def test_text_with_many_numbers(spark, monkeypatch):
    """Invented texts with more spans than are handled at a time equal the same spans found one text each."""
    parts = [f"{i % 7}{1000000 + 37 * i} x{i}@b.co, token=ab{i}cdefghijklmnop; 4111 1111 1111 1111\n" for i in range(150)]
    rows = spark.createDataFrame([(0, "".join(parts)), *enumerate(parts, 1)], "doc_id long, text string")
    monkeypatch.setattr(personal_data, "BLOCK", 4)
    monkeypatch.setattr(personal_data, "learn", lambda docs: (AllTrue(), 0.0))
    found = {r.doc_id: r for r in personal_data.find(rows).collect()}
    begins, want = np.cumsum([0, *map(len, parts)]).tolist(), []
    for i, begin in enumerate(begins[:-1], 1):
        want += [(x.kind, x.start + begin, x.end + begin, x.found) for x in [*found[i].base, *found[i].added]]
    assert len(want) >= 4 * len(parts)
    assert [tuple(x)[:4] for x in [*found[0].base, *found[0].added]] == sorted(want)
    clean = {r.doc_id: r.text for r in personal_data.redacted(rows).collect()}
    assert clean[0] == "".join(clean[i] for i in range(1, len(parts) + 1)) and "@" not in clean[0]


class AllTrue:
    """Stands for trees that choose every candidate."""

    def column(self, shape):
        return shape[0] * 0
