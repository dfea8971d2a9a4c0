"""Serialize arrays to compressed binary column values for transfer between the tasks of a job."""

import pickle

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def compress(data: bytes) -> bytes:
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def decompress(data: pa.Buffer) -> pa.Buffer:
    return pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes()), "zstd")


def uncompressed_size(column: str) -> Column:
    """Return each value's uncompressed size in bytes, read from its 8-byte header."""
    return F.conv(F.hex(F.substring(column, 1, 8)), 16, 10).cast("bigint")


def serialize(value: object) -> bytes:
    return compress(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))


def deserialize(cell: pa.BinaryScalar):
    return pickle.loads(decompress(cell.as_buffer()))
