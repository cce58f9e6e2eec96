"""Laying pieces into sequences one at a time, with few sequences open."""

from __future__ import annotations

import random

from cloakwork.llm.packing import OpenSequences, pack_pieces


def test_each_piece_takes_the_tightest_open_sequence():
    draw = random.Random(3)
    bins, free, new = OpenSequences(100, 4, 0), {}, 0  # free: space left in each open sequence
    for _ in range(3000):
        length = draw.choice([1, draw.randint(1, 30), draw.randint(1, 100), 100])
        sequence, offset = bins.place(length)
        fitting = [space for space in free.values() if space >= length]
        if fitting:
            assert free[sequence] == min(fitting)
        else:
            if len(free) == 4 and length < 100:  # one of the fullest closes
                (closed,) = free.keys() - {s for group in bins.by_space.values() for s in group}
                assert free[closed] == min(free.values())
                del free[closed]
            assert sequence == new
            free[sequence], new = 100, new + 1
        assert offset == 100 - free[sequence]
        free[sequence] -= length
        if not free[sequence]:
            del free[sequence]
        assert free == {s: space for space, group in bins.by_space.items() for s in group}


def test_packing_does_not_depend_on_batches(spark):
    pieces = spark.range(5000).selectExpr("id", "1 + pmod(hash(id), 4096) as length").coalesce(1)
    size, found = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"), []
    try:
        for rows in (10_000, 7):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
            found.append({tuple(r) for r in pack_pieces(pieces).collect()})
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found[0] == found[1] and len(found[0]) == 5000
