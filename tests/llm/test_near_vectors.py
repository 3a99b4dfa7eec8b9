import math

import numpy as np

from scorelab.llm.near_vectors import near_duplicate_vectors
from scorelab.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def expected(rows, similarity=0.93):
    """Every pair of one label compared; rows are (vec_id, vector, label)."""
    def usable(v, label):
        return label is not None and v and any(v) and all(x is not None and math.isfinite(x) for x in v)
    n_links, root = [0] * len(rows), {r[0]: r[0] for r in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    good = [i for i, r in enumerate(rows) if usable(r[1], r[2])]
    unit = {i: np.array(rows[i][1], float) / np.linalg.norm(np.array(rows[i][1], float)) for i in good}
    for a in good:
        for b in good:
            if a < b and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= similarity:
                n_links[a] += 1
                n_links[b] += 1
                x, y = sorted((find(rows[a][0]), find(rows[b][0])))
                root[y] = x
    return sorted((r[0], n, find(r[0]), find(r[0]) == r[0]) for r, n in zip(rows, n_links))


def got(df):
    return sorted(map(tuple, df.collect()))


def test_equals_comparing_all_pairs(spark, sf0001):
    vectors = read_table(spark, sf0001, "embeddings")
    rows = [(r.vec_id, r.embedding, r.label) for r in vectors.collect()]
    assert got(near_duplicate_vectors(vectors, cell_rows=20, block=16)) == expected(rows)


def test_groups_across_borders_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = []
    for _ in range(25):  # made-up groups, some pairs just above and below the limit
        base = rng.normal(size=8)
        for _ in range(12):
            rows.append((len(rows), [float(np.float32(x)) for x in base + rng.normal(size=8) * rng.choice([0, .15, .3])],
                         int(rng.integers(2))))
    odd = [None, [], [0.0] * 8, [math.nan] + [1.0] * 7, [math.inf] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0]]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, rows[0][1], None)]
    want = expected(rows)
    found = got(near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), cell_rows=30, block=10))
    assert found == want and sum(r[1] for r in want) > 500
    whole = near_duplicate_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), block=50)
    assert got(whole) == want  # one cell misses nothing


def test_vectors_that_vary_along_few_directions(spark):
    rng = np.random.default_rng(6)
    turn = np.linalg.qr(rng.normal(size=(64, 64)))[0][:4]  # made-up vectors of 4 dimensions, stored in 64
    base = np.repeat(rng.normal(size=(150, 4)), 4, axis=0)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(((base + rng.normal(size=base.shape) * 0.2) @ turn).astype(np.float32))]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    assert got(near_duplicate_vectors(vectors, cell_rows=20, block=16)) == expected(rows)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
