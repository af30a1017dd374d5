"""Document operators against brute force, on small tables with odd rows. All texts are made up."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import near_dedup
from tablewright.llm.decontamination import benchmark_overlaps, hit_words
from tablewright.llm.exact_dedup import exact_duplicates
from tablewright.llm.near_dedup import near_duplicates
from tablewright.llm.passage_dedup import repeated_passages, without_passages
from tablewright.llm.piece_tokens import encode_pieces
from tablewright.llm.quality import fit_quality, score_quality
from tablewright.llm.sharding import assign_shards
from tablewright.llm.text_batches import WordHasher
from tablewright.llm.token_files import WordTokens, read_token_files, write_token_files
from tablewright.llm.toxicity import fit_toxicity, score_toxicity
from tablewright.llm.url_filter import judge_pages

# The extra columns have names that the operators use inside or return.
SCHEMA = "doc_id long, text string, id int, kept string, start string"
ODD = [None, "", " ", "one", "two  words", "\n\t", "ünï çødé 😀", "a" * 3000, "x y " * 4000]


def vocabulary_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus(seed=3, size=60):
    """Random words, exact copies, copies with one changed word, and odd texts."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 90))) for _ in range(size)]
    for base in texts[:20]:
        changed = base.split(" ")
        changed[rng.randrange(len(changed))] = "changed"
        texts += [base, " ".join(changed), base.upper()]
    return [(i, t, 0, "x", "y") for i, t in enumerate(texts + ODD + ODD)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates(docs, no_docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(docs, no_docs, rows, percent):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates(docs, percent=percent).collect()}
    assert got == {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    if percent == 85:
        assert near_duplicates(no_docs).count() == 0


def test_sets_of_long_texts_are_made_in_small_slices():
    batch = pa.RecordBatch.from_pydict({"text": ["word " * 60_000] * 4})
    sizes = [n for _, n, *_ in near_dedup._row_sets(batch, "text", 5, WordHasher())]
    assert sizes == [1] * 4


def test_near_duplicates_of_a_few_words(spark):
    texts = [" ".join(f"{i}w{k}" for k in range(n)) for i in range(600) for n in (9, 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 for i in range(1200)}  # 4 of 5 word sequences in common


def test_benchmark_overlaps(spark, docs, no_docs, rows):
    items = [(0, " ".join(rows[0][1].split()[:14])), (1, "ONE"), (2, None), (3, "..."),
             (4, rows[1][1] + " and more"), (4, rows[1][1] + " and more"), (5, "two words")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = {}
    for i, text, *_ in rows:
        words, hit, found = word.findall(lower(text)), set(), set()
        for item, item_text in items:
            w = word.findall(lower(item_text))
            n = min(len(w), 10)
            for window in {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if n else ():
                for k in range(len(words) - n + 1):
                    if tuple(words[k:k + n]) == window:
                        hit |= set(range(k, k + n))
                        found.add(str(item))
        expected[i] = (len(words), len(hit), sorted(found))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_overlaps(docs, table)
    got = {r.doc_id: (r.n_words, r.n, r["items"])
           for r in found.withColumn("n", hit_words(F.col("hits"))).collect()}
    assert got == expected
    assert benchmark_overlaps(no_docs, table).count() == 0
    assert benchmark_overlaps(docs, table.limit(0)).where("size(hits) > 0").count() == 0


def test_repeated_passages(spark, no_docs):
    passage = "It has words that recur. Short one. " + " ".join(f"p{i}" for i in range(40)) + "."
    texts = [f"Été here. {passage} An end.", f"Other start 😀. {passage}\nMore.", "Short one.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeated_passages(docs)
    (span,) = spans.collect()
    assert (span.doc_id, span.first_id) == (1, 0)
    assert texts[1][span.start:span.stop] == passage
    cleaned = {r.doc_id: r.text for r in without_passages(docs, spans).collect()}
    assert cleaned == {0: texts[0], 1: "Other start 😀. \nMore.", 2: "Short one.", 3: None}
    assert repeated_passages(no_docs).count() == 0


def test_repeated_passages_equal_a_search_over_all_runs(spark):
    rng = random.Random(5)
    words = [[rng.choice(["a", "b", "c."]) + str(rng.randrange(90)) for _ in range(150)]
             for _ in range(12)]
    for later in range(4, 12):  # passages that begin and end anywhere, some with a changed word
        for _ in range(2):
            source, start, length = rng.randrange(later), rng.randrange(90), rng.randint(8, 60)
            place = rng.randrange(90)
            words[later][place:place + length] = words[source][start:start + length]
        words[later][rng.randrange(150)] = "changed"
    words += [["same"] * 80, words[3][10:60]]
    seen, want = {}, {}
    for i, text in enumerate(words):
        spoken = re.findall(r"\w+", " ".join(text))
        want[i] = set()
        for at in range(len(spoken) - 24):
            first = seen.setdefault(tuple(spoken[at:at + 25]), (i, at))
            if first != (i, at):
                want[i].update(range(at, at + 25))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(words)],
                                 "doc_id long, text string").repartition(3)
    got = {i: set() for i in want}
    for r in repeated_passages(docs).collect():
        text = " ".join(words[r.doc_id])
        before = len(re.findall(r"\w+", text[:r.start]))
        assert len(re.findall(r"\w+", text[r.start:r.stop])) == r.n_words >= 25
        got[r.doc_id].update(range(before, before + r.n_words))
    assert got == want and sum(map(bool, want.values())) > 5


def test_shards_are_even_and_slots_gapless(spark, docs, no_docs, rows):
    got = assign_shards(docs, 4).toPandas()
    assert sorted(got["doc_id"]) == [r[0] for r in rows]
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert all(got["size"] == [len(texts[i]) + 16 for i in got["doc_id"]])
    assert all(got["text_crc32"] == [zlib.crc32(texts[i]) for i in got["doc_id"]])
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert assign_shards(no_docs, 4).count() == 0
    copies = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    counts = [r["count"] for r in assign_shards(copies, 4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.2 * min(counts)


def test_piece_tokens_equal_the_library(docs, no_docs, rows):
    model = vocabulary_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_pieces(docs, model).collect()}
    for i, text, *_ in rows:
        ids = library.encode(text or "") + [library.eos_id()]
        assert got[i] == (ids, library.decode(ids))
    assert encode_pieces(no_docs, model).count() == 0


def test_token_files_give_back_the_library_ids(spark, docs, no_docs, rows, tmp_path):
    source = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(source)
    write_token_files(docs, str(tmp_path / "t"), source, end_id=2)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist())
           for r in read_token_files(spark, str(tmp_path / "t")).collect()}
    start = 0
    for i, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, ids)
        start += len(ids)
    write_token_files(no_docs, str(tmp_path / "none"), source, end_id=2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_words_with_marks_and_line_breaks_are_encoded_by_known_words():
    source = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(source)
    words = WordTokens(library.to_str())
    for text in ("an egg.\nAnd another,\n\n", " \nand\n\negg's \n é\n.", "\n\n x\n<|endoftext|>"):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.encode(text), "<i4").tolist() == ids
    assert {"egg", "another"} <= set(words)


@pytest.mark.parametrize("label, fit, score, least", [
    ("quality", fit_quality, score_quality, 0.95), ("toxic", fit_toxicity, score_toxicity, 0.85)])
def test_classifiers_on_held_out_labels(spark, data_root, docs, label, fit, score, least):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(texts, labels.where(~held_out))
    scored = score(texts, model).join(labels.where(held_out), "doc_id").where(
        F.col(label).isNotNull())
    means = {r[0]: r[1] for r in scored.groupBy(label).agg(
        F.avg((F.col("score") >= 0.5).cast("int"))).collect()}
    assert (means[1] + 1 - means[0]) / 2 >= least
    odd = score(docs, model).select("score").collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    unlabelled = fit(docs, labels.limit(0))
    assert {round(r.score, 3) for r in score(docs, unlabelled).select("score").collect()} == {0.5}


def test_page_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/1", "https://example.com/en/2?x=/y", "http://a.net/es/",
            "http://example.com", None, "no scheme/en/", "http://bad.org/1#x", "http://good.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("bad.org", 0)] * 60 + [("good.org", 1)] * 60 + [("other.com", 1), (None, 1)],
        "host string, good int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict)
           for r in judge_pages(pages, outcomes).collect()}
    assert got == {
        0: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        1: ("example.com", "/en/2", "example.com/en/", "block"),
        2: ("a.net", "/es/", "net/es/", "block"), 3: ("example.com", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"),
        6: ("bad.org", "/1", None, "block"), 7: ("good.org", "/", None, "allow")}
    assert judge_pages(pages, outcomes.limit(0)).where("rule is null and verdict = 'block'"
                                                       ).count() == 0


def test_hosts_without_outcomes_are_judged_by_domain_and_suffix(spark):
    outcomes = [(f"h{i}.bad.org", 0) for i in range(8)] * 20 + [("a.good.org", 1)] * 160
    outcomes += [(f"www.site{i}.biz", 0) for i in range(40)] * 5
    outcomes += [(f"www.site{i}.com", 1) for i in range(40)] * 5
    hosts = {"new.bad.org": "block", "bad.org": "block", "new.good.org": "allow",
             "new.biz": "block", "new.com": "allow", "new.net": "allow", "h1.bad.org": "block"}
    pages = spark.createDataFrame([(h, f"http://{h}/") for h in hosts], "page_id string, url string")
    got = judge_pages(pages, spark.createDataFrame(outcomes, "host string, good int"), rules=())
    rows = {r.page_id: r for r in got.collect()}
    assert {h: r.verdict for h, r in rows.items()} == hosts
    assert rows["new.bad.org"].reputation < 0.1 < 0.9 < rows["new.good.org"].reputation


def test_stages_tell_rows_without_own_id_apart(spark, tmp_path):
    text = [" ".join(f"{kind}{i}" for i in range(60)) for kind in "abc"]
    spark.createDataFrame([(1, text[2][:200])], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame(
        [(None, text[0]), (None, text[0]), (None, text[0] + " more"), (7, text[1]), (7, text[1]),
         (7, text[2]), (None, text[2] + " more")], "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    for name, left in (("exact copies", 5), ("near copies", 3), ("benchmark text", 2)):
        docs = stages[name](spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text"] and docs.count() == left
    assert {r.text[:2] for r in docs.collect()} == {"a0", "b0"}


def test_short_benchmark_items_remove_no_documents(spark, tmp_path):
    long_item = " ".join(f"q{i}" for i in range(12))
    spark.createDataFrame([(1, "the"), (2, long_item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "the clean text"), (2, f"the {long_item}")],
                                 "doc_id long, text string")
    left = corpus_pipeline.without_benchmark_text(spark, docs, str(tmp_path))
    assert [r.doc_id for r in left.collect()] == [1]
