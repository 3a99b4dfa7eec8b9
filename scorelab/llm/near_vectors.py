"""Near-duplicate embeddings: spherical k-means cells, and exact cosines inside them.

Unit vectors are assigned to the nearest of some centres.  Two similar vectors
mostly share a cell; a vector also visits every cell that can hold one similar to
it, so that no pair across a border is missed.  The vectors of a cell are compared
with each other and with its visitors, a block at a time, by matrix products in
double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm.components import connected_components
from scorelab.llm.near_duplicates import spanning_links
from scorelab.session import materialize, ship_package
from scorelab.sources.tables import read_table


def unit_rows(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    x = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spherical_kmeans(x: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of unit length that the rows of x gather around."""
    rng = np.random.default_rng(5)
    centres = x[rng.choice(len(x), min(cells, len(x)), replace=False)]
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        order = np.argsort(nearest, kind="stable")
        cell, start = np.unique(nearest[order], return_index=True)
        total = np.add.reduceat(x[order], start)
        norm = np.linalg.norm(total, axis=1, keepdims=True)
        centres[cell] = np.where(norm > 1e-12, total / np.maximum(norm, 1e-12), centres[cell])
    return centres


def fit_centres(vectors: DataFrame, cell_rows: int, most_cells: int, most_values: int) -> dict[int, np.ndarray]:
    """For each length of vector the centres of its cells, learnt from a bounded sample.

    Only vectors of one label are compared, so there is a cell for every
    ``cell_rows`` vectors of the most frequent label, ``most_cells`` at most.  The
    sample holds about ``most_values`` numbers.
    """
    centres = {}
    sizes = (vectors.groupBy(F.size("embedding").alias("n"), "label").count()
             .groupBy("n").agg(F.sum("count").alias("count"), F.max("count").alias("largest"))
             .orderBy(F.desc("count")).limit(64).collect())
    for n, count, largest in sizes:
        cells = min(most_cells, -(-largest // cell_rows))
        want = max(1, most_values // n // len(sizes))
        draw = F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < int(1_000_000 * min(1, want / count)) + 1
        rows = (vectors.where((F.size("embedding") == n) & draw).select("embedding").limit(2 * want)
                .toArrow().column(0).combine_chunks())
        if cells > 1 and len(rows):
            x = unit_rows(rows)
            centres[n] = spherical_kmeans(x[np.lexsort(x.T[:3])], cells)
    return centres


VISITS = 1 << 18  # rows that a task makes at once when vectors visit cells


def _assign(centres, similarity: float):
    """A function for mapInArrow: each vector under its own cell and those it visits."""
    # The plane between two centres is normal to their difference.  A vector linked to one beyond it
    # is at most their angle away from the plane, and so its distance at most the sine of that angle.
    apart = (1 - min(1, max(0, similarity)) ** 2) ** 0.5

    def run(batches):
        between = {n: np.sqrt(np.maximum(0, 2 - 2 * x @ x.T)) for n, x in centres.value.items()}
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for n in np.unique(sizes):
                every = np.flatnonzero(sizes == n)
                step = max(1, VISITS // len(between.get(n, "1")))
                for rows in (every[i:i + step] for i in range(0, len(every), step)):
                    part = batch.take(pa.array(rows))
                    if n not in between:
                        home, row, cell = np.zeros(len(rows), int), np.arange(len(rows)), np.zeros(len(rows), int)
                    else:
                        near = unit_rows(part.column("embedding")) @ centres.value[n].T
                        home = near.argmax(1)
                        reach = apart * between[n][home] + 1e-7  # for rounding
                        visits = near.max(1)[:, None] - near <= reach
                        visits &= np.arange(near.shape[1]) < home[:, None]  # each pair of cells meets once
                        visits[np.arange(len(rows)), home] = True
                        row, cell = np.nonzero(visits)
                    yield pa.RecordBatch.from_arrays(
                        [*part.take(pa.array(row)).columns, pa.array(cell, pa.int32()), pa.array(home[row] == cell)],
                        [*part.schema.names, "cell", "own"])
    return run


def _compare(similarity: float):
    """A function for applyInArrow: links between two blocks of a cell.

    Returns for each vector the number of rows it is linked to, and few links
    that connect all that are linked.
    """
    def run(group: pa.Table) -> pa.Table:
        i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
        ids, copies = group.column("vec_id").to_numpy(), group.column("copies").to_numpy()
        block = group.column("block").to_numpy()
        x = unit_rows(group.column("embedding").combine_chunks())
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        linked = x[left] @ x[right].T >= similarity
        if i == j:
            np.fill_diagonal(linked, False)
        counts = [(ids[left], linked @ copies[right])]
        if i != j:
            counts.append((ids[right], copies[left] @ linked))
        links = spanning_links(linked, ids[left], ids[right])
        a, b = (np.array(x, np.int64) for x in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        node, n = (np.concatenate(x) for x in zip(*counts))
        node, n = node[n > 0], n[n > 0]
        return pa.table({"a": np.concatenate([node, a]), "n": np.concatenate([n, np.zeros(len(a), np.int64)]),
                         "b": pa.array([*[None] * len(node), *b.tolist()], pa.int64())})
    return run


#: Vectors that have a direction: some component isn't zero, and all are finite.
USABLE = """embedding is not null and exists(embedding, x -> x != 0) and
    forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"""


def near_duplicate_vectors(vectors: DataFrame, similarity: float = 0.93, block: int = 2000, cell_rows: int = 2000,
                           most_cells: int = 4096, most_values: int = 2_000_000) -> DataFrame:
    """Groups of vectors of one label whose cosine is ``similarity`` or more.

    ``vectors`` has vec_id, embedding and label; other columns are ignored.
    Rows of different labels, without a label, or whose vector is null, empty,
    zero or holds null or non-finite numbers are linked with nothing; so are
    vectors of different length.

    Returns for each row vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable over links) and kept (whether
    that is the row's own).  Equal vectors are compared once.  No pair below the
    similarity is linked, and none above it is missed.  The less the vectors gather
    around centres, the more cells each one visits, up to comparing all pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = vectors.where(f"label is not null and vec_id is not null and {USABLE}")
    version = [F.xxhash64("embedding").alias("h1"), F.xxhash64(F.reverse("embedding"), F.lit(1)).alias("h2")]
    classes = materialize(usable.groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
                          .select("*", *version), "near_vectors", spread=False)
    centres = spark.sparkContext.broadcast(fit_centres(classes, cell_rows, most_cells, most_values))
    assigned = classes.select("label", "vec_id", "copies", "embedding")
    schema = assigned.select("*", F.lit(0).alias("cell"), F.lit(True).alias("own")).schema
    cells = materialize(assigned.mapInArrow(_assign(centres, similarity), schema), "near_vectors", spread=False)
    cell = ["label", "cell", "size"]
    cells = cells.withColumn("size", F.size("embedding"))
    # blocks of a cell's own vectors come first and meet all, those of visitors meet only them
    blocks = (cells.groupBy(*cell).agg(F.ceil(F.count_if("own") / block).cast("int").alias("homes"),
                                       F.ceil(F.count_if(~F.col("own")) / block).cast("int").alias("guests"))
              .where("homes > 0"))
    met = (cells.join(blocks, cell)
           .withColumn("block", F.expr("""cast(if(own, pmod(xxhash64(vec_id), homes),
                                                  homes + pmod(xxhash64(vec_id), guests)) as int)"""))
           .withColumn("other", F.explode(F.expr("sequence(0, if(own, homes + guests, homes) - 1)")))
           .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other"))
           .drop("own", "homes", "guests", "other"))
    found = materialize(met.groupBy(*cell, "i", "j").applyInArrow(_compare(similarity), "a long, n long, b long"),
                        "near_vectors", spread=False)
    # a row that repeats both id and vector is one node with links to its copies
    members = (usable.select("vec_id", "label", *version)
               .join(classes.select("label", "h1", "h2", F.col("vec_id").alias("leader"), "copies"),
                     ["label", "h1", "h2"]))
    members = materialize(members.select("vec_id", "leader", "copies"), "near_vectors", spread=False)
    links = found.where("b is not null").select("a", "b").unionByName(
        members.select(F.col("vec_id").alias("a"), F.col("leader").alias("b")))
    counts = found.where("b is null").groupBy(F.col("a").alias("leader")).agg(F.sum("n").alias("n"))
    linked = (members.join(counts, "leader", "left")
              .select("vec_id", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links")))
    rest = vectors.where(~F.coalesce(F.expr(f"label is not null and vec_id is not null and {USABLE}"), F.lit(False)))
    every = linked.unionByName(rest.select("vec_id", F.lit(0).cast("long").alias("n_links")))
    components = connected_components(links).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (every.join(components, "vec_id", "left")
            .select("vec_id", "n_links", component.alias("component_id"), (component == F.col("vec_id")).alias("kept")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table at a cosine of 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
