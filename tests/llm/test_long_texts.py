"""Long, broken and repetitive texts take bounded time and memory."""

from __future__ import annotations

import io
import re
import time
import tracemalloc

import numpy as np
import pytest

from orderlake.llm.language import visible_text
from orderlake.llm.quality import AttentionModel, encode
from orderlake.llm.token_files import Shard, expand, grammar, write_shard


@pytest.mark.parametrize("copies", [20, 200])
def test_copies_of_a_passage_shrink_to_little_more_than_one(copies):
    passage = np.random.default_rng(3).integers(0, 49_000, 2000)
    symbols, per_document, rules, first_rule = grammar(np.tile(passage, copies), np.full(copies, 2000))
    assert len(symbols) <= 2 * copies and len(rules) < 2000 and per_document.sum() == len(symbols)
    assert (expand(symbols, rules, first_rule) == np.tile(passage, copies)).all()


@pytest.mark.parametrize("top", [3, 60_000, 70_000, 300_000])
def test_shards_give_back_each_document(top):
    draw = np.random.default_rng(top)
    passages = [draw.integers(0, top, n) for n in (1, 2, 50, 400)]
    lengths = draw.integers(1, 12, 300)
    documents = [np.concatenate([passages[i] for i in draw.integers(0, 4, n)]).astype("<u4") for n in lengths]
    documents += [np.zeros(5000, "<u4"), np.arange(top, dtype="<u4")]
    file = io.BytesIO()
    write_shard(file, [None, *range(len(documents) - 1)], [ids.tobytes() for ids in documents])
    shard = Shard(file.getvalue())
    assert shard.keys == [None, *range(len(documents) - 1)]
    assert shard.documents() == [ids.tobytes() for ids in documents]
    assert shard.document_lengths().tolist() == list(map(len, documents))
    assert all((shard.document(i) == documents[i]).all() for i in (0, 7, len(documents) - 2))


def test_visible_text_matches_a_plain_pattern():
    plain = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)
    pieces = ["<script>", "</script >", "<STYLE a>", "</style>", "<!--", "-->", "<b>", "<", ">", "word", " ", "<scripts>"]
    draw = np.random.default_rng(5)
    for _ in range(3000):
        html = "".join(draw.choice(pieces, draw.integers(0, 12)))
        assert visible_text(html) == plain.sub(" ", html), html


@pytest.mark.parametrize("piece", ["<script ", "<script>", "<!-- >", "<", "<html ", "<style></script>"])
def test_a_page_of_open_tags_is_scanned_once(piece):
    begin = time.process_time()
    visible_text(piece * (2_000_000 // len(piece)))
    assert time.process_time() - begin < 5


def test_scores_of_long_texts_need_little_memory():
    model = AttentionModel.fresh()
    texts = ["", None, "short", "one more word " * 60, "passages that differ %d " * 90_000]
    found = model.scores(texts)
    passages = [encode(text) for text in texts]
    starts = np.cumsum([0, *map(len, passages[:-1])])
    assert np.allclose(found, model.forward(np.concatenate(passages), starts)[0], atol=1e-5)
    assert len(model.scores([])) == 0
    text = "all of a long text counts " * 2_000_000
    tracemalloc.start()
    model.scores([text])
    assert tracemalloc.get_traced_memory()[1] < 2 * len(text) + (100 << 20)
    tracemalloc.stop()
