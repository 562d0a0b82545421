"""Documents dealt into chunks of bounded size, and compact rows between chunks and hash buckets.

Operators that compare every document with the whole corpus ask in chunks and
answer in buckets: a chunk sends each hash bucket one row with the packed
hashes it asks about, and the bucket sends one row back. A chunk is found
again from its documents' ids alone, so any task can be repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK_BYTES = 8 << 20


def _prime_from(n: int) -> int:
    while any(n % k == 0 for k in range(2, int(n ** 0.5) + 1)):
        n += 1
    return n


def chunk_count(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> int:
    """A prime number of chunks of about chunk_bytes of text, so that ids in regular steps still spread evenly."""
    total = docs.agg(F.sum(F.octet_length("text").cast("decimal(38,0)"))).first()[0] or 0
    return _prime_from(max(2, int(total // chunk_bytes) + 1))


def chunk_of(doc_id: str, text: str, chunks: int) -> Column:
    """The chunk of a document; rows without an id go by their text."""
    return F.pmod(F.coalesce(F.col(doc_id), F.xxhash64(text)), F.lit(chunks)).cast("int")


def pack(values: np.ndarray) -> bytes:
    """An integer array as bytes, compressed plane by plane: small or regular values take little more than their low bytes."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The array that pack was given."""
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], decompressed_size=n * width, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, n).T.copy().view(kind).reshape(n)


def groups(keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """A stable order of keys 0..count-1, and where each key starts in it (one entry more at the end)."""
    order = np.argsort(keys, kind="stable")
    return order, np.searchsorted(keys[order], np.arange(count + 1))


def with_document(texts: DataFrame, columns: str) -> T.StructType:
    """The schema of a result that hands on the document column of texts as it came, followed by more columns."""
    return T.StructType([texts.schema["document"], *T.StructType.fromDDL(columns).fields])
