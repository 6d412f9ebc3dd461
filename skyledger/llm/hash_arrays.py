"""Read-only maps from 63-bit hashes to integer tuples, as sorted arrays that workers memory-map.

A map is range-partitioned by hash into shard files, each written by the Spark task that aggregated
it. Within a shard, the leading bits of the sorted hashes are replaced by a bucket directory with
about 12 entries per bucket. Each entry stores the next 32 bits and an index into the shard's
distinct value rows, five or six bytes in total. The false positive rate for a missing hash is about
3e-9, regardless of map size. An ``exact`` map stores all bits.
"""

import uuid
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from skyledger.llm.arrays import mix64, lengths_to_offsets, runs

_FETCHED_SHARDS = 32


class _Shard(NamedTuple):
    """The arrays of a shard file, in on-disk order."""

    values: np.ndarray
    remainders: np.ndarray
    directory: np.ndarray
    codes: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """Metadata for a stored map: its location, shard count and number of values per hash."""

    folder: str
    shards: int
    width: int
    exact: bool = False

    def locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's shard and in-shard offset rescaled to 63 bits, preserving key order."""
        shard, offset = np.divmod(
            keys.view(np.uint64), np.uint64(-(-(1 << 63) // self.shards))
        )
        return shard.view(np.int64), offset.view(np.int64) * self.shards

    def write_shard(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard of sorted keys, with one column of ``values`` per key.

        The file is committed by rename, and a retried task writes identical bytes.
        """
        _, unique_idx, codes = np.unique(
            hash_columns(values), return_index=True, return_inverse=True
        )
        buckets, remainders = self.split(self.locate(keys)[1], len(keys))
        directory = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << _bucket_bits(len(keys)))
        )
        arrays = _Shard(values[:, unique_idx], remainders, directory, codes)
        sizes = len(keys), len(unique_idx)
        parts = [np.array(sizes, "<i8").tobytes()]
        for array, (dtype, _) in zip(arrays, self._layout(*sizes), strict=True):
            parts.append(array.astype(dtype).tobytes())
        write_file(f"{self.folder}/{shard}.bin", b"".join(parts))

    def map_shard(self, shard: int) -> _Shard:
        """Return a shard's arrays as zero-copy views of its file buffer."""
        buffer = map_file(f"{self.folder}/{shard}.bin")
        arrays = [np.frombuffer(buffer, "<i8", 2)]
        for dtype, count in self._layout(*arrays[0].tolist()):
            arrays.append(
                np.frombuffer(buffer, dtype, count, sum(arr.nbytes for arr in arrays))
            )
        return _Shard(arrays[1].reshape(self.width, -1), *arrays[2:])

    def split(
        self, places: np.ndarray, n_entries: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split in-shard offsets into buckets and remainders for a shard of size ``n_entries``."""
        shift = 63 - _bucket_bits(n_entries)
        return places >> shift, (
            places if self.exact else (places >> shift - 32).astype(np.uint32)
        )

    def _layout(
        self, n_entries: int, n_value_rows: int
    ) -> list[tuple[np.dtype | str, int]]:
        return [
            ("<i8", self.width * n_value_rows),
            ("<i8" if self.exact else "<u4", n_entries),
            ("<u4", (1 << _bucket_bits(n_entries)) + 1),
            (np.min_scalar_type(n_value_rows), n_entries),
        ]


class MappedArrays:
    """Reader for a stored map. Shards are memory-mapped lazily and paged in by the OS.

    Remote shards must be loaded into memory, so only a limited number are cached between lookups.
    """

    def __init__(self, arrays: HashArrays) -> None:
        self._arrays = arrays
        self._shards: dict[int, _Shard] = {}
        is_local = isinstance(_resolve(arrays.folder)[0], fs.LocalFileSystem)
        self._max_kept = arrays.shards if is_local else _FETCHED_SHARDS

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one column of values per key, with zeros for missing keys."""
        order = np.argsort(keys)
        shard_ids, offsets = self._arrays.locate(keys[order])
        result = np.zeros((self._arrays.width, len(keys)), np.int64)
        for shard_id, key_slice in runs(shard_ids):
            shard = self._shards.get(shard_id) or self._arrays.map_shard(shard_id)
            if len(self._shards) < self._max_kept:
                self._shards[shard_id] = shard
            if len(shard.codes):
                buckets, remainders = self._arrays.split(
                    offsets[key_slice], len(shard.codes)
                )
                found, entry_idx = _search_buckets(shard, buckets, remainders)
                result[:, order[key_slice][found]] = shard.values[
                    :, shard.codes[entry_idx[found]]
                ]
        return result


def _bucket_bits(n_entries: int) -> int:
    return (n_entries >> 4).bit_length()


def _search_buckets(
    shard: _Shard, buckets: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search within buckets; return a match mask and entry indices."""
    low = shard.directory[buckets].astype(np.int64)
    end = shard.directory[buckets + 1]
    for bit in reversed(range(int((end - low).max()).bit_length())):
        probe = low + (1 << bit) - 1
        low += (
            (probe < end) & (shard.remainders.take(probe, mode="clip") < targets)
        ) << bit
    return (low < end) & (shard.remainders.take(low, mode="clip") == targets), low


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """Compute a 63-bit hash of each column of an integer matrix."""
    hashes = np.zeros(columns.shape[1], np.int64)
    for row in columns:
        hashes = extend_hashes(hashes, row)
    return hashes


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated hash of each sequence after appending one value."""
    return (mix64(hashes + values) >> np.uint64(1)).view(np.int64)


def write_file(uri: str, content: bytes) -> None:
    """Write a file to shared storage atomically, so readers never see a partial write."""
    file_system, path = _resolve(uri)
    file_system.create_dir(path.rpartition("/")[0])
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(tmp_path) as stream:
        stream.write(content)
    file_system.move(tmp_path, path)


def map_file(uri: str) -> pa.Buffer:
    """Memory-map a local file, or read a remote file into memory."""
    file_system, path = _resolve(uri)
    if isinstance(file_system, fs.LocalFileSystem):
        with pa.memory_map(path) as mapped_file:
            return mapped_file.read_buffer()
    with file_system.open_input_file(path) as remote_file:
        return remote_file.read_buffer()


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))
