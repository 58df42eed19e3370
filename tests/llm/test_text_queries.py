"""The text queries against plain versions of what they compute, over whole tables."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.tokens import vocabulary_path


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def texts_of(spark, folder) -> dict[int, str]:
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def token_ids(text: str, end: int) -> np.ndarray:
    return np.array([*tokenizer().encode(text, add_special_tokens=False).ids, end], "<u4")


def components(ids, links) -> dict:
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {i: root(i) for i in ids}


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_near_duplicate_groups_match_all_pairs(spark, folder):
    sets = {key: shingles(text) for key, text in texts_of(spark, folder).items()}
    holders: dict = {}
    for key, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(key)
    shared = Counter((a, b) for keys in holders.values() for i, a in enumerate(keys) for b in keys[i + 1 :])
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    expected = components(sets, links)
    rows = queries.near_duplicate_documents(spark, folder).collect()
    assert len(rows) == len(sets)
    for row in rows:
        key = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[key]), expected[key], expected[key] == key)


def test_repeated_windows_are_cut(spark, folder):
    data = {key: text.encode() for key, text in texts_of(spark, folder).items()}
    seen = Counter(hash(text[i : i + 400]) for text in data.values() for i in range(len(text) - 399))
    rows = queries.documents_without_repeats(spark, folder).collect()
    assert len(rows) == len(data)
    for row in rows:
        text = data[row["doc_id"]]
        gone = np.zeros(len(text) + 2, int)
        for i in range(len(text) - 399):
            if seen[hash(text[i : i + 400])] > 1:
                gone[i + 1] += 1
                gone[i + 401 if i + 401 < len(gone) else -1] -= 1
        cut = np.cumsum(gone)[1 : len(text) + 1] > 0
        kept = bytes(np.frombuffer(text, np.uint8)[~cut])
        spans = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        assert (row["n_bytes"], row["n_removed"], row["n_spans"]) == (len(text), int(cut.sum()), spans)
        assert row["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_stored_token_ids_match_the_tokenizer(spark, folder):
    texts = texts_of(spark, folder)
    rows = {row["doc_id"]: row for row in queries.stored_token_ids(spark, folder).collect()}
    start = 0
    for key in sorted(texts):
        ids = token_ids(texts[key], 1)
        row = rows[key]
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packed_pieces_hold_every_id_once(spark, folder):
    texts = texts_of(spark, folder)
    rows = queries.packed_documents(spark, folder).orderBy("doc_id", "start").collect()
    ids = {key: token_ids(text, 2) for key, text in texts.items()}
    reached = dict.fromkeys(texts, 0)
    sequences: dict = {}
    for row in rows:
        key, end = row["doc_id"], row["start"] + row["length"]
        assert row["start"] == reached[key] and row["doc_tokens"] == len(ids[key])
        assert row["ids_crc32"] == zlib.crc32(ids[key][row["start"] : end].tobytes())
        reached[key] = end
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    assert reached == {key: len(found) for key, found in ids.items()}
    padding = 0
    for pieces in sequences.values():
        filled = 0
        for offset, length in sorted(pieces):
            assert offset == filled
            filled += length
        assert filled <= 4096
        padding += 0 if filled & (filled - 1) == 0 else 4096 - filled
    assert padding <= 0.01 * sum(map(len, ids.values()))


def test_archived_pages_refer_to_the_first_equal_one(spark, folder):
    pages = {
        row["page_id"]: (row["html"] or "").encode()
        for row in spark.read.parquet(f"{folder}/pages.parquet").collect()
    }
    first: dict = {}
    for key in sorted(pages):
        first.setdefault(pages[key], key)
    rows = queries.archived_pages(spark, folder).collect()
    assert len(rows) == len(pages)
    for row in rows:
        html = pages[row["page_id"]]
        refers_to = first[html] if len(html) >= 100 and first[html] != row["page_id"] else None
        assert (row["payload_bytes"], row["payload_digest"]) == (len(html), hashlib.sha256(html).hexdigest())
        assert (row["record_type"], row["refers_to"]) == ("response" if refers_to is None else "revisit", refers_to)


def test_scores_find_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = queries.document_quality(spark, folder).collect()
    assert all(0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3) for row in rows)
    assert all(row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0) for row in rows)
    tested = [row["predicted"] == labels[row["doc_id"]] for row in rows if row["held_out"] and row["doc_id"] in labels]
    assert np.mean(tested) >= 0.9
