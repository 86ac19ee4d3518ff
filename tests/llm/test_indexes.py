import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm import arrays
from tillcast.llm.difference_cover import suffix_array
from tillcast.llm.fm_index import FmIndex

small_alphabet_sequences = st.lists(st.integers(0, 3), max_size=150)


@settings(deadline=None, max_examples=300)
@given(
    small_alphabet_sequences | st.lists(st.sampled_from([0, 5, 2**31 - 2]), max_size=40)
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_suffix_array_handles_long_single_symbol_run():
    assert (
        suffix_array(np.full(100_000, 255, np.uint8)).tolist()
        == list(range(100_000))[::-1]
    )


@settings(deadline=None, max_examples=200)
@given(
    small_alphabet_sequences,
    st.lists(st.lists(st.integers(-1, 5), min_size=1, max_size=4), max_size=8),
)
def test_fm_index_locates_all_occurrences(symbols, patterns):
    index = FmIndex(np.array(symbols, np.int64), sample_rate=5)
    lengths = np.array([len(pattern) for pattern in patterns], np.int64)
    flat_patterns = np.array(
        [symbol for pattern in patterns for symbol in pattern], np.int64
    )
    first_rows, counts = index.search(
        flat_patterns, arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    for pattern, first_row, count in zip(patterns, first_rows, counts):
        expected = [
            i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@settings(deadline=None)
@given(small_alphabet_sequences, st.integers(1, 6))
def test_rolling_hashes_match_iff_windows_match(symbols, width):
    hashes = arrays.rolling_hashes(
        arrays.mix64(np.array(symbols, np.int64)), width
    ).tolist()
    windows = [tuple(symbols[i : i + width]) for i in range(len(symbols) - width + 1)]
    assert len(hashes) == len(windows)
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))
