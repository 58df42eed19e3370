"""The word cache gives the ids that the vocabulary gives for whole texts."""

import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from orderlake.llm.tokens import WordEncoder, vocabulary_path

# Made up for this test: accents, joined letters, digits, marks, other scripts and odd spaces.
TEXTS = [
    "The cat's hat, the CAT'S hat... don't (stop)!",
    "Äpfel ß ÿ Ÿ µ ª º œuvre İstanbul ΟΔΟΣ école école",
    "x1 1x 42, a-b a--b. __init__ foo<| <|endoftext|> <|endoftext|>. |> ...",
    "日本語のテキスト。 привет, мир!  no break\ttab\r\nline \U0001f600!",
    " ",
    "",
    None,
]


def test_words_encode_as_in_whole_texts_whatever_the_cache_holds():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    expected = [
        np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in TEXTS
    ]
    for max_cached in (1, 20, 1000):
        encoder = WordEncoder(vocabulary_path(), max_cached)
        for _ in range(3):
            assert encoder.encode(TEXTS) == expected
            assert [encoder.encode([text])[0] for text in TEXTS] == expected


def test_many_texts_take_memory_for_the_words_of_one():
    encoder = WordEncoder(vocabulary_path())
    text = " ".join(f"word{'abcdefghij'[i % 10]}" for i in range(5000))
    encoder.encode([text])
    tracemalloc.start()
    found = encoder.encode([text] * 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(map(len, found)) + 2_000_000
