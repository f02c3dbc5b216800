"""Tests that hashes map one-to-one to the words and n-grams of the input texts."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    WHITESPACE_TRANSLATION,
    chunk_slices,
    hash_words,
    minhash_signatures,
    hash_ngrams,
)
from tests.llm.support import random_text, split_words

PATTERNS = {
    WHITESPACE_TRANSLATION: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TRANSLATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = st.sampled_from([*"aAbÉé \n\x0b\x00\x1f\xa0,😀", "abcdefgh"])
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 4))
def test_hashes_map_one_to_one_to_ngrams(texts, translation, order):
    hashed = hash_ngrams(hash_words(pa.array(texts, pa.string()), translation), order)
    tokenized = [split_words(text, PATTERNS[translation]) for text in texts]
    ngrams = [
        tuple(words[max(end - order, 0) : end])
        for words in tokenized
        for end in range(1, len(words) + 1)
    ]
    assert hashed.sizes.tolist() == [*map(len, tokenized)]
    assert (
        len(set(ngrams))
        == len(set(hashed.values))
        == len(set(zip(ngrams, hashed.values)))
    )


def test_minhash_estimates_jaccard_similarity():
    words = [f"w{n}" for n in range(500)]
    word_sets = hash_words(
        pa.array([" ".join(words[:400]), " ".join(words[100:])])
    ).distinct()
    left_signature, right_signature = minhash_signatures(word_sets, 4000)
    assert abs((left_signature == right_signature).mean() - 0.6) < 0.03


def test_chunking_preserves_every_text_intact():
    texts = pa.array(
        [None, random_text(1, 500), "", *(random_text(n, 5) for n in range(40))]
    )
    chunks = [texts[row_slice] for row_slice in chunk_slices(texts, 200)]
    assert len(chunks) > 5 and pa.concat_arrays(chunks) == texts
