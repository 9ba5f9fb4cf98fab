"""Values summed up over packed places equal those of a plain lookup, and a place takes few bytes."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict

import numpy as np
import pytest

from grantscope.llm import packed_lookup
from grantscope.llm.packed_lookup import PACK, PACK_TYPE, Places, sum_values


def test_sums_equal_a_plain_lookup(spark, monkeypatch):
    monkeypatch.setattr(packed_lookup, "HELD_PLACES", 500)
    rng = np.random.default_rng(4)
    universe = np.append(rng.integers(-(1 << 63), (1 << 63) - 1, 300), [-(1 << 63), (1 << 63) - 1, 0])
    places, packs, places_of_one = Places(4), [], 0
    expected = defaultdict(lambda: [0, 0.0])
    table = {int(k): float(i) - 5 for i, k in enumerate(universe[::2])}
    for first in (7 << 33, 0, 90):  # rows of one task may come from several files
        rows = first + np.arange(40)
        owners, keys = rng.integers(0, 40, 400), rng.choice(universe, 400)
        packs += [p for found in places.add(rows, owners, keys) for p in found.to_pylist()]
        places_of_one += int((keys == universe[10]).sum())
        for row, key in zip(rows[owners].tolist(), keys.tolist(), strict=True):
            if key in table:
                expected[row][0] += 1
                expected[row][1] += table[key]
    packs += [p for found in places.packed() for p in found.to_pylist()]
    assert not list(places.packed())
    packed = spark.createDataFrame([(p,) for p in [*packs, None]], PACK)
    entries = spark.createDataFrame(list(table.items()), "key long, value double")
    rows = sum_values(packed, entries, 4).collect()
    found = {r["row"]: (r["found"], r["value"]) for r in rows}
    assert found.keys() == expected.keys() and len(rows) == len(found)
    assert all(found[r][0] == n and math.isclose(found[r][1], v, abs_tol=1e-9) for r, (n, v) in expected.items())
    one = entries.where("value = 0")
    assert sum(r["found"] for r in sum_values(packed, one, 4).collect()) == places_of_one
    assert sum_values(packed, entries.limit(0), 4).isEmpty() and sum_values(packed.limit(0), entries, 4).isEmpty()


@pytest.mark.parametrize("distinct, most", [(20_000, 4), (1 << 62, 11)])
def test_a_place_takes_few_bytes(distinct, most):
    rng = np.random.default_rng(5)
    n = 400_000
    keys = packed_lookup.spread(rng.integers(0, distinct, n)).view(np.int64)
    places = Places(5)
    packs = [*places.add(np.arange(4_000), np.sort(rng.integers(0, 4_000, n)), keys), *places.packed()]
    size = sum(len(zlib.compress(v, 1)) for found in packs for f in list(PACK_TYPE)[2:] for v in found.field(f.name).to_pylist() if v)
    assert size < most * n
