"""Phrases against a count of every run of words. Texts of the small tables are made up."""

import random
import re
from collections import Counter

import pytest

from tablewright.llm.phrases import collocations

# Extra columns carry the names that the operator uses or returns.
SCHEMA = "doc_id long, text string, lang string, word string, a int, shard int, n string"


def plain(rows, top=2000):
    """All phrases by counting every run of words in memory. Rows are (text, language)."""
    f, total = {}, Counter()
    for text, lang in rows:
        counts = f.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in f.items():
        candidates = {p: n for p, n in counts.items() if len(p) > 1 and n >= 10}
        covered = Counter()
        for p, n in candidates.items():
            if len(p) == 3:
                for inner in {p[:2], p[1:]}:
                    covered[inner] = max(covered[inner], n)
        found = []
        for p, a in candidates.items():
            if 100 * covered[p] < 50 * a or not covered[p]:
                score, _, left, right = min(
                    (1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]],
                     counts[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                   for i, (score, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(result)


def corpus():
    rng = random.Random(4)
    words = ["Über", "den", "new", "York", "city", "a b", "x", "(x)", "hot", "dog", "stand"]
    rows = []
    for i in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"])
                       for w in rng.choices(words, weights=range(1, 12), k=rng.randint(0, 25)))
        rows.append((text, rng.choice(["en", "en", "en", "de", None])))
    return rows + [("x " * 5000, "en"), (None, "en"), ("", None), (" ., ", "zz"), ("new york", "fr")
                   ] + [("same old text here", "en")] * 40


def as_rows(df):
    return sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in df.collect())


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_a_count_of_every_run(spark, top):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, lang, "w", 1, 7, "n") for i, (t, lang) in enumerate(rows)],
                                 SCHEMA).repartition(3)
    want = plain(rows, top)
    assert as_rows(collocations(docs, top=top)) == want and len(want) > 12
    if top == 7:
        assert collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_of_stored_documents(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    want = plain([(r.text, r.lang) for r in docs.select("text", "lang").collect()])
    assert as_rows(collocations(docs)) == want and len(want) > 100
