import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.parcels import RecordCodec

RECORD_CODEC = RecordCodec({"wide": np.int64, "narrow": np.uint16}, has_text=True)
# Each record is (sender, receiver, wide, narrow, text).
RECORDS = st.tuples(
    st.integers(0, 2),
    st.integers(0, 2),
    st.integers(-(2**63), 2**63 - 1),
    st.integers(0, 2**16 - 1),
    st.binary(),
)


def pack_records(sender, records):
    outgoing = [record for record in records if record[0] == sender]
    receivers, wide, narrow = (
        np.array([record[i] for record in outgoing], np.int64) for i in (1, 2, 3)
    )
    return RECORD_CODEC.pack(
        sender,
        receivers,
        pa.array([record[4] for record in outgoing], pa.binary()),
        wide=wide,
        narrow=narrow,
    )


@settings(deadline=None)
@given(st.lists(RECORDS, max_size=30))
def test_records_round_trip_ordered_by_sender_then_send_order(records):
    packed = pa.concat_tables(pack_records(sender, records) for sender in (2, 0, 1))
    for receiver in range(3):
        actual = RECORD_CODEC.unpack(
            packed.filter(packed["receiver"].to_numpy() == receiver)
        )
        expected = sorted(
            (record for record in records if record[1] == receiver),
            key=lambda record: record[0],
        )
        assert list(zip(actual["sender"], actual["wide"], actual["narrow"])) == [
            (r[0], r[2], r[3]) for r in expected
        ]
        assert actual["text"].tobytes() == b"".join(record[4] for record in expected)
