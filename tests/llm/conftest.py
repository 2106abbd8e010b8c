import random

import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Invented texts with near copies, repeats, odd rows and a column whose name clashes with the operators' own."""
    rng = random.Random(5)
    names = ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(900)]
    texts = [" ".join(rng.choice(names) for _ in range(rng.randint(60, 160))) for _ in range(60)]
    for i in range(12):  # near copies with one changed word, and exact copies
        words = texts[i].split(" ")
        words[len(words) // 2] = "changed"
        texts += [" ".join(words), texts[i]]
    texts += [None, "", "  \n ", "one two", "line of words here\n" * 40, "x" * 5000, "é😀 ñ", texts[0] + " " + "tail " * 3]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([(*r, r[0]) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, digest long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
