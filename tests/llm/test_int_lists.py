from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.int_lists import pack, pack_sorted, unpack, unpack_sorted


def flatten_lists(lists, dtype):
    return np.array(list(chain(*lists)), dtype), lengths_to_offsets(
        list(map(len, lists))
    )


def unflatten_lists(values, offsets):
    return [values[start:stop].tolist() for start, stop in pairwise(offsets)]


def column(values):
    return pa.chunked_array([values[:1], values[1:]], pa.binary())


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))))
def test_lists_round_trip_when_reordered(lists):
    packed = pack(*flatten_lists(lists, np.int64))
    assert unflatten_lists(*unpack(column(packed[::-1]))) == lists[::-1]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1)).map(sorted)))
def test_sorted_key_lists_round_trip_when_reordered(lists):
    packed = pack_sorted(*flatten_lists(lists, np.uint64))
    assert unflatten_lists(*unpack_sorted(column(packed[::-1]))) == lists[::-1]


def test_dense_keys_are_encoded_compactly():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**32, 2**16, np.uint64))
    assert sum(
        map(len, pack_sorted(keys, np.arange(0, len(keys) + 1, 4096)))
    ) < 3 * len(keys)
