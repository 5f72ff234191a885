"""Arrival sequence numbers against a brute-force rank."""

import random

from playledger.operators.sequence import with_arrival_seq


def test_matches_brute_force_rank(spark):
    rnd = random.Random(7)
    rows = []
    for run in ("a-1", "a-2", "b-0"):
        for page in range(1, rnd.randint(2, 9)):
            for pos in rnd.sample(range(40), rnd.randint(0, 12)):
                copies = 2 if rnd.random() < 0.2 else 1
                rows.extend([(run, page, pos)] * copies)
    df = spark.createDataFrame(rows, "run_id string, page int, pos int")
    got = {(r.run_id, r.page, r.pos): r.seq
           for r in with_arrival_seq(df, ["run_id"], "page", "pos", block_size=3).collect()}
    ordered = sorted(rows)
    expect = {}
    for i, key in enumerate(ordered):
        expect.setdefault(key, i + 1)  # copies share the rank of the first copy
    assert got == expect


def test_partition_count_does_not_matter(spark):
    rows = [(f"r{r}", p, q) for r in range(3) for p in range(1, 5) for q in range(7)]
    df = spark.createDataFrame(rows, "run_id string, page int, pos int")
    a = sorted(tuple(r) for r in with_arrival_seq(df.repartition(1), ["run_id"], "page", "pos").collect())
    b = sorted(tuple(r) for r in with_arrival_seq(df.repartition(13), ["run_id"], "page", "pos").collect())
    assert a == b
    assert sorted(x[-1] for x in a) == list(range(1, len(rows) + 1))
