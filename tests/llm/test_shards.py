import zlib
from collections import defaultdict

import numpy as np
import pytest

from footfall.llm.shards import permute, shard_rows


@pytest.mark.parametrize("total", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation_is_one_to_one(total):
    moved = permute(np.arange(total), total, 3)
    assert sorted(moved) == list(range(total))
    assert total < 64 or (moved != np.arange(total)).mean() > 0.9


@pytest.mark.parametrize("per_bucket", [5, 10_000])
def test_shards_are_even_gapless_and_reproducible(spark, documents, prose, per_bucket):
    texts = [prose.text(3) for _ in range(40)] + ["same"] * 30 + [None, "", "é"]
    docs = documents(texts, ids=[*range(40), *[7] * 30, None, 8, 8])
    rows = shard_rows(docs, shards=4, per_bucket=per_bucket).collect()
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in rows) == sorted(
        (i or -1, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in zip([*range(40), *[7] * 30, None, 8, 8], texts)
    )
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    again = shard_rows(docs.repartition(5), shards=4, per_bucket=per_bucket).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(again, key=key) == sorted(rows, key=key)
    assert shard_rows(docs.limit(0)).count() == 0
