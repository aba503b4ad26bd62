import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import parcels


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300), st.just(0))
    )
)
def test_pack_unpack_round_trip(rows):
    columns = np.array(rows, np.int64).reshape(-1, 3).T
    assert parcels.unpack(parcels.pack(*columns)).tolist() == columns.tolist()


@pytest.mark.parametrize("rows", [0, 1, 5000])
def test_payloads_round_trip_and_replies_restore_row_order(rows):
    rng = np.random.default_rng(rows)
    shards = rng.zipf(1.5, rows)
    columns = rng.integers(-(2**63), 2**63 - 1, (2, rows))
    order = np.argsort(shards, kind="stable")
    encoded = parcels.encode_parcels(7, shards, *columns)
    assert parcels.decode_parcels(encoded, 2).tolist() == columns[:, order].tolist()

    shuffled = encoded.take(rng.permutation(len(encoded)))
    replies = parcels.encode_payloads(shuffled, ~parcels.decode_parcels(shuffled, 2))
    assert parcels.decode_replies(replies, shards, 2).tolist() == (~columns).tolist()

    words = pa.array([f"é\0{n}".encode() for n in range(rows)], pa.binary())
    decoded_words, counts = parcels.decode_word_parcels(
        parcels.encode_word_parcels(7, shards, words, np.arange(rows))
    )
    assert decoded_words == words.take(order) and counts.tolist() == order.tolist()


def test_single_row_payload_encoding_is_vectorized(monkeypatch):
    monkeypatch.setattr(parcels, "pack", None)
    keys = np.arange(200_000)
    assert parcels.decode_parcels(
        parcels.encode_parcels(1, keys, keys), 1
    ).tolist() == [keys.tolist()]
