"""Test the word hashing and record serialization helpers."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tests.llm.corpus import split_words
from tripline.llm.parcels import unique_index_and_inverse, pack, unpack
from tripline.llm.words import Words

deterministic_settings = settings(database=None, deadline=None, derandomize=True)


@deterministic_settings
@given(
    arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(0, 20))),
    st.integers(0, 5),
)
def test_pack_unpack_round_trip(records, slow_fields):
    assert np.array_equal(unpack(pa.scalar(pack(records, slow_fields))), records)


@pytest.mark.parametrize("step", [1, 2**52, -3])
def test_unique_index_and_inverse_matches_numpy_across_key_ranges(step):
    keys = np.random.default_rng(0).integers(50, size=300) * step
    _, first_indices, inverse = np.unique(keys, return_index=True, return_inverse=True)
    assert all(
        map(np.array_equal, unique_index_and_inverse(keys), (first_indices, inverse))
    )


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"a\0é \n\x0b\x1c", "a" * 7, "a" * 31])), min_size=1
    )
)
def test_hashes_match_iff_words_are_equal(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    tokenized = Words.of(pa.array(["sliced off", *texts])[1:])
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    words = split_words(" ".join(texts))
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
