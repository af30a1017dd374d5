"""Queries over stored tables: every column they return, against plain Python. All texts are made up."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablewright.llm import (decontamination, exact_dedup, piece_tokens, quality, sharding,
                             token_files, toxicity)

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents and benchmark items, and both as Python rows."""
    rng = random.Random(11)
    texts = [" ".join(rng.choices([f"Wort{i}" for i in range(200)], k=rng.randint(1, 80)))
             for _ in range(40)]
    items = [("b10", texts[3]), ("b9", " ".join(texts[5].split()[:14])), ("b2", "Never, seen"),
             ("b1", "Short ITEM"), ("b0", None), ("b3", "")]
    texts += [None, "", " ", texts[0], texts[0], None, "a short item, çà", "x " * 3000,
              f"before {texts[3]} after", "ünï 😀\n\n語"]
    documents = [(7 * i + 1, text) for i, text in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(documents, "doc_id long, text string").repartition(3).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder, documents, items


def by_id(df):
    rows = df.collect()
    found = {row.doc_id: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found


def test_shards(spark, tables):
    folder, documents, _ = tables
    rows = by_id(sharding.document_shards(spark, folder))
    slots = defaultdict(list)
    for doc_id, text in documents:
        row, data = rows.pop(doc_id), (text or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        assert row["law"] == "bytes" and row["grown_shard"] is None and 0 <= row["shard"] < 40
        slots[row["shard"]].append(row["slot"])
    assert not rows
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_contaminated_documents(spark, tables):
    folder, documents, items = tables
    windows = defaultdict(set)
    for item, text in items:
        run = words(text)
        for start in range(max(len(run) - 9, 1) if run else 0):
            windows[tuple(run[start:start + 10])].add(item)
    rows = by_id(decontamination.contaminated_documents(spark, folder))
    assert any(row["contaminated"] for row in rows.values())
    for doc_id, text in documents:
        run, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for start in range(len(run) - len(window) + 1):
                if tuple(run[start:start + len(window)]) == window:
                    hit.update(range(start, start + len(window)))
                    found |= names
        assert rows[doc_id] == {
            "doc_id": doc_id, "n_words": len(run), "n_hit": len(hit), "n_items": len(found),
            "items_sha256": sha256(",".join(sorted(found))), "contaminated": bool(hit)}


def test_exact_copies(spark, tables):
    folder, documents, _ = tables
    groups = defaultdict(list)
    for doc_id, text in documents:
        groups[text or ""].append(doc_id)
    assert by_id(exact_dedup.exact_duplicate_documents(spark, folder)) == {
        doc_id: {"doc_id": doc_id, "keep_id": max(group), "group_size": len(group),
                 "kept": doc_id == max(group), "text_sha256": sha256(text)}
        for text, group in groups.items() for doc_id in group}


def test_token_files(spark, tables):
    folder, documents, _ = tables
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = {}, 0
    for doc_id, text in documents:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want[doc_id] = {"doc_id": doc_id, "start": start, "n_tokens": len(ids),
                        "ids_crc32": zlib.crc32(np.array(ids, "<u4").tobytes())}
        start += len(ids)
    assert by_id(token_files.token_file_digests(spark, folder)) == want


def test_piece_tokens(spark, tables):
    folder, documents, _ = tables
    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = {}
    for doc_id, text in documents:
        ids = library.encode(text or "", add_eos=True)
        want[doc_id] = {"doc_id": doc_id, "n_tokens": len(ids),
                        "ids_sha256": sha256(" ".join(map(str, ids))),
                        "decoded_sha256": sha256(library.decode(ids))}
    assert by_id(piece_tokens.piece_token_digests(spark, folder)) == want


@pytest.mark.parametrize("query, folds, held_out, least", [
    (toxicity.document_toxicity, 5, 0, 0.5), (quality.document_quality, 4, 2, 0.7)])
def test_scored_documents(spark, data_root, query, folds, held_out, least):
    folder = os.path.join(data_root, "sf0.01")
    rows = by_id(query(spark, folder))
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    for doc_id, row in rows.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % folds == held_out)
        assert 0 <= row["score"] <= 1 and row["predicted"] == int(row["score"] >= least)
