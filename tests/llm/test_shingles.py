"""Test that equal words have the same hash and distinct words have different hashes."""

from itertools import combinations, product
from string import ascii_lowercase

from hypothesis import given
from hypothesis import strategies as st

from tickspark.llm.shingles import word_hashes

PIECES = [*"aAbÄä\0\x1c\x85\xa0😀 \t\n\v\f\r", "a" * 7, "a" * 23]


@given(st.lists(st.sampled_from(PIECES), max_size=80).map("".join))
def test_hash_covers_whole_word_and_ignores_context(text):
    words = text.encode().lower().split()
    hashes = word_hashes(text).tolist()
    assert hashes == [word_hashes(word.decode()).item() for word in words]
    assert len(set(hashes)) == len(set(words))


def test_words_differing_in_two_positions_or_length_do_not_collide():
    words = {"a" + "\0" * length for length in range(40)}
    for (i, j), (char_i, char_j) in product(
        combinations(range(24), 2), product(ascii_lowercase, repeat=2)
    ):
        words.add("a" * i + char_i + "a" * (j - i - 1) + char_j + "a" * (23 - j))
    assert len(set(word_hashes(" ".join(words)).tolist())) == len(words)
