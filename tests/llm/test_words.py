import random

import numpy as np
import pytest

from lapsewatch.llm.kernels import sliding_reduce
from lapsewatch.llm.words import TokenizedTexts

# Words that differ only in length, in one byte next to an 8-byte block boundary, or in block order.
VOCABULARY = [
    *(letter * length for letter in (b"a", b"\0") for length in (1, 7, 8, 9, 16, 17)),
    b"aaaaaaab",
    b"aaaaaaaab",
    b"aaaaaaaabbbbbbbb",
    b"bbbbbbbbaaaaaaaa",
    b"\x85\xa0\xff\x1c",
]


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 25, 50])
def test_window_hashes_are_equal_iff_words_are_equal(size):
    rng = random.Random(size)
    separators = [b" ", b"\t\r\n", b"\x0b", b"\x0c  "]
    sequences = [rng.choices(VOCABULARY, k=rng.randrange(120)) for _ in range(200)]
    texts = [rng.choice(separators).join(words) for words in sequences * 2] + [
        b"",
        b" \n",
    ]
    expected = [
        (text_index, b" ".join(words[start : start + size]))
        for text_index, words in enumerate(sequences * 2)
        for start in range(len(words) - size + 1)
    ]

    words = TokenizedTexts(texts)
    starts = words.window_starts(size)
    windows = [words.quote(start, start + size) for start in starts]
    hashes = words.window_hashes(size)[starts].tolist()
    assert list(zip(words.text_of[starts], windows)) == expected
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


@pytest.mark.parametrize("texts", [[], [b""], [b" ", b"too short"]])
def test_texts_without_enough_words_have_no_windows(texts):
    assert (
        len(TokenizedTexts(texts).window_starts(5))
        == len(TokenizedTexts(texts).window_hashes(5))
        == 0
    )


@pytest.mark.parametrize("size", [1, 2, 7, 26, 40, 41, 100])
def test_sliding_minimum_matches_brute_force(size):
    values = np.random.default_rng(size).permutation(40)
    expected = [values[start : start + size].min() for start in range(41 - size)]
    assert sliding_reduce(values, size, np.minimum).tolist() == expected
