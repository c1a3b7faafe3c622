import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quayside.llm.arrays import distinct_keys
from quayside.llm.int_lists import INTEGER_CODEC, records

# Many of these keys differ only in their least significant bits.
KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 9) | st.integers(2**64 - 9, 2**64 - 1)


@given(st.lists(KEYS))
def test_distinct_keys_matches_numpy_unique(keys):
    keys = np.array(keys, np.uint64)
    expected = np.unique(keys, return_index=True, return_inverse=True)
    assert [array.tolist() for array in distinct_keys(keys)] == [
        array.tolist() for array in expected
    ]


@pytest.mark.parametrize(
    "packing, shape", [(INTEGER_CODEC, 1000), (records(np.float64, 3), (1000, 3))]
)
def test_list_encoding_is_independent_of_other_list_lengths(packing, shape):
    values = np.random.default_rng(0).integers(-(2**52), 2**52, shape)
    coarse_offsets = np.array([0, 900, 900, 1000])
    fine_offsets = np.array([0, *range(900, 1001)])
    assert (
        packing.pack(values, coarse_offsets)[0] == packing.pack(values, fine_offsets)[0]
    )
    for offsets in (coarse_offsets, fine_offsets):
        unpacked = packing.unpack(pa.chunked_array([packing.pack(values, offsets)]))
        assert [array.tolist() for array in unpacked] == [
            values.tolist(),
            offsets.tolist(),
        ]
