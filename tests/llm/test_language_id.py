"""Rank-order language profiles against a plain version. All texts are made up."""

from collections import Counter

import pytest

from tablewright.llm.language_id import (PROFILE_GRAMS, TEXT_GRAMS, document_languages,
                                         fit_languages, gram_counts, predict_languages)

WORDS = {"xx": "alba morin teska dovu rilla", "yy": "gruth skwarn bekk thrumm vorst"}
ODD = [None, "", " \n", "12 34 !?", "A", "ß İ 中文字 😀", "alba gruth " * 9000]
# Extra columns carry the names that the operator uses or returns.
SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int, id int"


def corpus():
    rows = []
    for i in range(80):
        lang = "xx" if i % 3 else "yy"
        words = WORDS[lang].split()
        rows.append((i, " ".join(words[(i * k) % 5] for k in range(1, 4 + i % 7)), lang, "s", 0, 1))
    odd = [(100 + i, text, lang, None, None, None)
           for i, (text, lang) in enumerate(zip(ODD, [None, "xx", "yy", "yy", None, None, "xx"]))]
    return rows + odd + [(None, "gruth alba", "yy", "s", 0, 1), rows[0]]


def grams(text):
    """N-grams and their occurrences, found one by one; hashed like the operator's."""
    letters = "".join(c if c.isalpha() else " " for c in f" {(text or '').lower()} ")
    found = Counter()
    for size in (1, 2, 3):
        for at in range(len(letters) - size + 1):
            run = letters[at:at + size]
            if (run[1] if size == 3 else run).strip():
                key = 0
                for c in run:
                    key = key << 21 | (1 if c == " " else ord(c))
                found[key * 0x9E3779B97F4A7C15 % 2**64 >> 24] += 1
    return found


def ranked(counts, limit):
    return {g: i for i, (_, g) in enumerate(sorted((-n, g) for g, n in counts.items())[:limit])}


def test_gram_counts_equal_a_search_of_every_run():
    rows, keys, counts = gram_counts(ODD)
    got = [Counter() for _ in ODD]
    for row, key, n in zip(rows, keys, counts):
        got[row][int(key)] = int(n)
    assert got == [grams(text) for text in ODD]


def test_languages_equal_a_plain_out_of_place_search(spark):
    rows = corpus()
    weights = {}
    for i, text, lang, *_ in rows:
        if i is not None and lang and text:
            found = grams(text)
            for g, n in found.items():
                weights.setdefault(lang, Counter())[g] += 1_000_000 * n // sum(found.values())
    profiles = {lang: ranked(w, PROFILE_GRAMS) for lang, w in sorted(weights.items())}

    def nearest(text):
        places = ranked(grams(text), TEXT_GRAMS)
        if not places:
            return "und", 0.0
        worst = len(places) * PROFILE_GRAMS
        apart = {lang: sum(abs(p[g] - i) if g in p else PROFILE_GRAMS for g, i in places.items())
                 for lang, p in profiles.items()}
        best = min(apart, key=apart.get)
        return best, 1 - apart[best] / worst

    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = predict_languages(docs, fit_languages(docs))
    assert sorted(found.columns) == sorted(docs.columns)
    got = [(r.doc_id, r.lang_pred, round(r.score, 9)) for r in found.collect()]
    want = [(i, lang, round(score, 9)) for i, text, *_ in rows for lang, score in [nearest(text)]]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_nothing_learnt_and_empty_tables(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    none = docs.limit(0)
    assert predict_languages(none, fit_languages(docs)).count() == 0
    rows = predict_languages(docs, fit_languages(none)).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}


def test_a_sample_of_each_language_is_enough(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    found = predict_languages(docs.where("doc_id < 80"), fit_languages(docs, sample_docs=8))
    assert found.select("doc_id", "lang_pred").join(
        docs.select("doc_id", "lang").distinct(), "doc_id").where("lang != lang_pred").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_documents(spark, data_root, folder):
    rows = document_languages(spark, f"{data_root}/{folder}").toPandas()
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").toPandas()
    both = rows.merge(docs, on="doc_id")
    assert len(both) == len(docs)
    assert (both.loc[both["text"].isna(), "lang_pred"] == "und").all()
    judged = both[both["held_out"] & both["lang"].notna() & both["text"].notna()]
    assert (judged["lang"] == judged["lang_pred"]).mean() > 0.95
