"""Pack many small records into one row per (sender, receiver) pair to reduce the number of shuffled rows."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tickloom.llm import arrays


def _compress(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compress each slice with zstd. Spark's default shuffle codec only finds repeats, saving little on short text."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(data[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _decompress(blobs: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(zstandard.ZstdDecompressor().decompress, blobs.to_pylist())),
        np.uint8,
    )


@dataclass(frozen=True)
class RecordCodec:
    """Codec for records with integer ``fields``, each mapped to a NumPy type, and an optional binary ``text``.

    Records are byte-transposed: a packed row stores the first byte of every record, then the second, and so on. The
    high bytes of small integers then form runs of zeros, which the shuffle codec compresses well.
    """

    fields: dict[str, type]
    has_text: bool = False

    @property
    def schema(self) -> str:
        return "receiver bigint, sender bigint, numbers binary" + (
            ", text binary" if self.has_text else ""
        )

    @property
    def _record(self) -> np.dtype:
        return np.dtype(list(self.fields.items()))

    def pack(
        self,
        sender: int,
        receivers: np.ndarray,
        text: pa.Array | None = None,
        **values: np.ndarray
    ) -> pa.Table:
        """Serialize records into one row per receiver, preserving input order within each row."""
        order = np.argsort(receivers, kind="stable")
        starts, sizes = arrays.runs(arrays.changes(receivers[order]))
        records = np.empty(len(order), self._record)
        bounds = arrays.lengths_to_offsets(sizes)
        for name in self.fields:
            records[name] = values[name][order]
        byte_planes = records.view(np.uint8).reshape(-1, records.itemsize).T
        blobs = pa.array(
            [
                byte_planes[:, start:end].tobytes()
                for start, end in pairwise(bounds.tolist())
            ],
            pa.binary(),
        )
        columns = {
            "receiver": receivers[order[starts]],
            "sender": np.full(len(sizes), sender),
            "numbers": blobs,
        }
        if self.has_text:
            data, offsets = arrays.from_binary_array(text.take(order))
            columns["text"] = _compress(data, offsets[bounds])
        return pa.table(columns)

    def unpack(self, packed: pa.Table) -> dict[str, np.ndarray]:
        """Deserialize records, ordered by ``sender`` then input order. Fields are int64 and texts are concatenated."""
        packed = packed.sort_by("sender")
        dtype = self._record
        blobs = packed["numbers"].to_pylist()
        byte_planes = [
            np.frombuffer(blob, np.uint8).reshape(dtype.itemsize, -1)
            for blob in blobs or [b""]
        ]
        records = np.frombuffer(np.concatenate(byte_planes, axis=1).T.tobytes(), dtype)
        values = {name: records[name].astype(np.int64) for name in self.fields}
        values["sender"] = np.repeat(
            packed["sender"].to_numpy(), [len(blob) // dtype.itemsize for blob in blobs]
        )
        if self.has_text:
            values["text"] = _decompress(packed["text"])
        return values
