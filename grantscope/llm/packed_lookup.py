"""Sum up a table's values over all places where its keys occur, if it is too large to send to every task.

Tasks gather the places and send them packed: dealt into groups of keys, and in each group every key
once with the rows it is in. There the packs meet the group's part of the table, and the sums go back
packed too, to be added up row by row. So what is moved is a few bytes a place, and no key is a burden
however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

HELD_PLACES = 1 << 21  # places that a task gathers before it packs them
GROUP_BYTES = 25  # a group has the places of less than 2 ** 25 bytes of text
# The part of a pack that belongs to one group; the part without a group names the rows.
PACK_TYPE = pa.struct({"first": pa.int64(), "group": pa.int32(), "keys": pa.binary(), "times": pa.binary(), "owners": pa.binary(), "rows": pa.binary()})
PACK = "pack struct<first: long, group: int, keys: binary, times: binary, owners: binary, rows: binary>"

SUMS = pa.schema({"first": pa.int64(), "owners": pa.binary(), "found": pa.binary(), "value": pa.binary()})

_SPREAD = 0x9E3779B97F4A7C15


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``keys`` in a sorted table, and whether they are there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def spread(keys: np.ndarray) -> np.ndarray:
    """Keys as numbers that are even over all 64 bits; a bijection."""
    with np.errstate(over="ignore"):
        return keys.astype(np.uint64) * np.uint64(_SPREAD)


def planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _steps(numbers: np.ndarray) -> bytes:
    """Ascending numbers packed as their differences."""
    with np.errstate(over="ignore"):
        return planes(np.diff(numbers, prepend=0))


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(from_planes(data, np.int64))


def group_bits(text_bytes: int) -> int:
    """The groups for texts of so many bytes, as a power of two."""
    return min(max(4, text_bytes.bit_length() - GROUP_BYTES), 16)


def _group(keys: np.ndarray, bits: int) -> np.ndarray:
    return (spread(keys) >> np.uint64(64 - bits)).astype(np.uint16)


class Places:
    """The places that one task gathers, packed whenever there are many."""

    def __init__(self, bits: int):
        self.bits = bits
        self.clear()

    def clear(self) -> None:
        self.keys, self.owners, self.rows, self.n_rows, self.size = [], [], [], 0, 0

    def add(self, rows: np.ndarray, owners: np.ndarray, keys: np.ndarray) -> Iterator[pa.Array]:
        """Add all ``keys``, which occur in ``rows[owners]``. A row must be added only once."""
        used = np.bincount(owners, minlength=len(rows)) > 0
        self.keys.append(keys)
        self.owners.append((np.cumsum(used) - 1 + self.n_rows)[owners].astype(np.uint32))
        self.rows.append(rows[used])
        self.n_rows, self.size = self.n_rows + int(used.sum()), self.size + len(keys)
        if self.size >= HELD_PLACES:
            yield from self.packed()

    def packed(self) -> Iterator[pa.Array]:
        """One pack of all that is held."""
        if not self.size:
            return
        keys, owners, rows = (np.concatenate(x) for x in (self.keys, self.owners, self.rows))
        self.clear()
        order = np.argsort(keys, kind="stable")
        order = order[np.argsort(_group(keys, self.bits)[order], kind="stable")]
        keys, owners = keys[order], owners[order]
        group = _group(keys, self.bits)
        cuts = np.append(np.flatnonzero(np.diff(group.astype(np.int64), prepend=-1)), len(group))
        first = int(rows[0])
        parts = [{"first": first, "rows": _steps(rows)}]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            fresh = np.flatnonzero(np.append(True, keys[a + 1 : b] != keys[a : b - 1]))
            times = planes(np.diff(fresh, append=b - a).astype(np.uint32))
            parts.append({"first": first, "group": int(group[a]), "keys": _steps(keys[a:b][fresh]), "times": times, "owners": planes(owners[a:b])})
        yield pa.array(parts, PACK_TYPE)


def with_packs(batch: pa.RecordBatch | pa.Array, schema: pa.Schema) -> pa.RecordBatch:
    """Rows without a pack, or packs without anything else, in a table that has both."""
    columns = {"pack": batch} if isinstance(batch, pa.Array) else dict(zip(batch.schema.names, batch.columns, strict=True))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(len(batch), f.type)) for f in schema], schema=schema)


def sum_values(packs: DataFrame, table: DataFrame, bits: int) -> DataFrame:
    """``row, found, value``: the places in a row whose key is in ``table``, and the sum of their values.

    ``packs`` has a column ``pack`` made with the same ``bits``, ``table`` has distinct ``key, value``.
    Rows without such a place are left out; the others come once.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = pa.array(_group(batch.column("key").to_numpy(), bits).astype(np.int32))
            yield pa.RecordBatch.from_arrays([group, batch.column("key"), batch.column("value")], names=["group", "key", "value"])

    def look_up(packs: pa.Table, entries: pa.Table) -> pa.Table:
        table, values = entries.column("key").to_numpy(), entries.column("value").to_numpy()
        order = np.argsort(table)
        table, values = table[order], values[order]
        sums = []
        for first, keys, times, owners in zip(*(packs.column(c) for c in ("first", "keys", "times", "owners")), strict=True) if len(table) else ():
            place, known = find(table, _from_steps(keys.as_buffer()))
            times = from_planes(times.as_buffer(), np.uint32)
            owners = from_planes(owners.as_buffer(), np.uint32)[np.repeat(known, times)]
            found = np.bincount(owners)
            value = np.bincount(owners, weights=np.repeat(values[place[known]], times[known]))
            some = np.flatnonzero(found)
            if len(some):
                sums.append({"first": first.as_py(), "owners": _steps(some), "found": planes(found[some]), "value": planes(value[some])})
        return pa.Table.from_pylist(sums, SUMS)

    def add_up(sums: pa.Table) -> pa.Table:
        rows = _from_steps(next(r.as_buffer() for r in sums.column("rows") if r.is_valid))
        found, value = np.zeros(len(rows), np.int64), np.zeros(len(rows))
        for owners, n, v in zip(*(sums.column(c) for c in ("owners", "found", "value")), strict=True):
            if owners.is_valid:
                owners = _from_steps(owners.as_buffer())
                found[owners] += from_planes(n.as_buffer(), np.int64)
                value[owners] += from_planes(v.as_buffer(), np.float64)
        some = found > 0
        return pa.table({"row": rows[some], "found": found[some], "value": value[some]})

    packs = packs.where("pack is not null").select("pack.*")
    parts = table.select("key", "value").mapInArrow(deal, "group int, key long, value double").groupBy("group")
    dealt = packs.where("group is not null").drop("rows").groupBy("group")
    sums = dealt.cogroup(parts).applyInArrow(look_up, "first long, owners binary, found binary, value binary")
    sums = sums.unionByName(packs.where("group is null").select("first", "rows"), allowMissingColumns=True)
    return sums.groupBy("first").applyInArrow(add_up, "row long, found long, value double")
