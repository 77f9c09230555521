"""Working on many texts at once inside a task, in pieces small enough to bound its memory."""

import ctypes
import math
import platform
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brinkwatch.schemas import Schema, to_ddl

SLICE_BYTES = 1 << 20

_IS_ALPHANUMERIC = np.array(
    [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
)

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The numbers of two settings of mallopt(3).
_M_TRIM_THRESHOLD, _M_MMAP_THRESHOLD = -1, -3


def configure_allocator() -> None:
    """Have this worker keep up to 256 MB of freed arrays for the next ones, for as long as it lives.

    The GNU allocator otherwise returns large arrays to the system, which has to map and clear their pages anew for
    every block. Other allocators are left as they are.
    """
    if platform.libc_ver()[0] == "glibc":
        for setting, n_bytes in (
            (_M_TRIM_THRESHOLD, 256 << 20),
            (_M_MMAP_THRESHOLD, 32 << 20),
        ):
            ctypes.CDLL(None).mallopt(setting, n_bytes)


def chunks(items: Iterator, size: int) -> Iterator[list]:
    """The items in lists of ``size``, of which the last may be shorter."""
    while chunk := list(islice(items, size)):
        yield chunk


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into even slices of up to about ``size`` bytes of ``column``."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
            marks = np.linspace(0, ends[-1], math.ceil(ends[-1] / size) + 1)[1:]
            for start, stop in pairwise(
                [0, *np.unique(np.searchsorted(ends, marks) + 1)]
            ):
                yield batch.slice(start, stop - start)


def map_slices(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Mapping],
    schema: Schema,
    column: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Turn every slice of ``rows`` into the columns that ``compute`` returns for it."""
    struct = StructType.fromDDL(to_ddl(schema))
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slice_batches(batches, column, size):
            yield pa.RecordBatch.from_pydict(compute(piece), arrow_schema)
        # Workers outlive their tasks, and would hold on to what Arrow has freed.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, struct)


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings, one after another, and where each string begins and the last one ends."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """The reverse of ``bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of these lengths begin, followed by their end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each index as often as its count says, and beside it 0, 1, ... up to that count."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def pack_ints(numbers: Sequence[int] | np.ndarray, level: int = 3) -> bytes:
    """Compress whole numbers byte plane by byte plane, so that their empty high bytes cost nothing."""
    return zstandard.compress(
        np.asarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), level
    )


def unpack_ints(packed: bytes) -> np.ndarray:
    """The reverse of ``pack``."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.ravel()
        .view("<i4")
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    values = values ^ values >> 30
    for multiplier, shift in zip(_HASH_MULTIPLIERS, (27, 31)):
        values *= multiplier
        values ^= values >> shift
    return values


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes in ascending order, and where each came from.

    Sorting numbers is several times quicker than sorting indexes, so the indexes ride in the hashes' low bits. The
    rare hashes that differ only there are put right afterwards.
    """
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~low_bits
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= low_bits
    origins = keys.view(np.int64)
    ascending = hashes[origins]
    if (ascending[1:] < ascending[:-1]).any():
        mended = np.argsort(ascending, kind="stable")
        return ascending[mended], origins[mended]
    return ascending, origins


def hash_strings(spellings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = spellings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def factorize(values: np.ndarray) -> np.ndarray:
    """A small number for each value, the same exactly for equal values."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def outside_white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are neither a space nor one of the controls from tab to carriage return."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def outside_punctuation(data: np.ndarray) -> np.ndarray:
    """Which bytes belong neither to white space nor to ASCII, Latin-1 or general punctuation."""
    inside = _IS_ALPHANUMERIC[data]
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    inside[np.concatenate([latin, latin + 1, general, general + 1, general + 2])] = (
        False
    )
    return inside


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of several texts in reading order. Work on spellings is done once, in the ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    byte_starts: np.ndarray
    counts: np.ndarray

    def per_text(self, of_spelling: pa.Array) -> np.ndarray:
        """For each text, the sum over its words of a number or flag that is given for the vocabulary."""
        return self.total(of_spelling.to_numpy(zero_copy_only=False)[self.codes])

    def total(self, of_word: np.ndarray) -> np.ndarray:
        """For each text, the sum of a whole number or flag that is given for every word."""
        return np.diff(lengths_to_offsets(of_word)[lengths_to_offsets(self.counts)])


def split_words(
    texts: pa.Array, inside: Callable[[np.ndarray], np.ndarray] = outside_white_space
) -> TokenizedTexts:
    """The longest runs of bytes for which ``inside`` holds."""
    data, text_offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    in_word = inside(data)
    edges = np.flatnonzero(np.diff(in_word, prepend=False)).astype(np.int32)
    starts, ends = edges[::2], edges[1::2]
    encoded = from_bytes_and_offsets(
        data[in_word], lengths_to_offsets(ends - starts), pa.string()
    ).dictionary_encode()
    counts = np.diff(np.searchsorted(starts, text_offsets))
    rows = np.repeat(np.arange(len(texts)), counts)
    codes = encoded.indices.to_numpy().astype(np.int64)
    return TokenizedTexts(
        encoded.dictionary, codes, rows, starts - text_offsets[rows], counts
    )
