"""Near-duplicate documents by SetSketch registers.

A document's set of word shingles is summarised in registers: for each of a
number of hash functions the smallest exponentially distributed hash value, kept
only as its truncated logarithm. Registers of a union are the maxima of both
sides' registers, and equal registers are likelier the more two sets share.

1. Equal sets are reduced to one representative by grouping.
2. Bands of finely spaced registers put similar sets into common buckets, so
   finely that unrelated sets hardly ever share one. A joint likelihood estimate
   from the coarser registers of two members tells whether they may be linked;
   such members are connected into clusters.
3. Inside the clusters, links are confirmed on the full shingle sets.
4. Components are found among representatives; copies then take over theirs.

Clusters larger than a block are split over many tasks, see `_exact_links`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.storage import save
from eventide.llm.words import Spans, Words, distinct, pieces
from eventide.sources.tables import read_table

BANDS, ROWS = 20, 3
#: Registers are spaced by the powers of FINE where they name buckets, and by every STEP-th power where they are compared.
FINE, STEP, RATE = 1.001, 96, 20.0
BASE = FINE ** STEP
#: Estimated similarity from which documents of a bucket go into one cluster. It lies more than four
#: standard errors below the similarity of linked documents.
NEAR = 0.5
#: Members of a cluster that one task compares, and their shingles, which take about 65 bytes each there.
BLOCK, BLOCK_SHINGLES = 4000, 3_000_000

_FACTORS = np.random.default_rng(7).integers(0, 2**31, (2, BANDS * ROWS), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's begin."""
    words = Words(texts, fold_case=True)
    begin, end, row = words.windows(width, whole_if_shorter=True)
    value = Spans(words.hashes()).hash(begin, end)
    row, value = distinct(row, value)
    return value, np.searchsorted(row, np.arange(len(texts) + 1))


def registers(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Finely spaced SetSketch registers of consecutive non-empty sets, a row for each."""
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(first), BANDS * ROWS), np.uint32)
    for k in range(BANDS * ROWS):
        least[:, k] = np.minimum.reduceat(low * _FACTORS[0, k] + high * _FACTORS[1, k], first)
    exponential = -np.log1p(-(least + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(FINE)), 0, 65535).astype(np.uint16)


def coarse(fine: np.ndarray) -> np.ndarray:
    """The same registers spaced by BASE, a byte each."""
    return np.minimum(fine // STEP, 255).astype(np.uint8)


def similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets, from registers and set sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 41)[None] * np.minimum(u / (1 - u), (1 - u) / u)
    part = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    over, under = part(u - (1 - u) * j), part(1 - u - u * j)
    fit = (above * np.log(np.maximum(over, 1e-9)) + below * np.log(np.maximum(under, 1e-9))
           + (a.shape[1] - above - below) * np.log(np.maximum(1 - over - under, 1e-9)))
    return j[np.arange(len(j)), fit.argmax(1)]


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values, first = shingle_sets(piece.column("text"), width)
            n = np.diff(first)
            full = np.flatnonzero(n)
            one, two = np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
            packed: list = [None] * len(n)
            bands: list = [None] * len(n)
            if len(full):
                one[full] = np.add.reduceat(values * values, first[:-1][full])
                two[full] = np.add.reduceat(values ^ (values >> np.uint64(29)), first[:-1][full])
                fine = registers(values, first[:-1][full])
                for i, banded, compared in zip(full, fine, coarse(fine)):
                    bands[i], packed[i] = banded.tobytes(), compared.tobytes()
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(n, pa.int64()), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                 pa.array(packed, pa.binary()), pa.array(bands, pa.binary())],
                ["id", "n", "one", "two", "registers", "bands"])
    return run


def _connect(group: np.ndarray, n: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """For each row the first one of its group that similar rows connect it to.

    Rows come sorted by group. One row of each group at a time is compared with
    all that it is not connected to yet, never one of the largest component: a
    similar pair in two components has an end outside the largest one. A large
    group of similar rows so costs few comparisons for each.
    """
    size = len(group)
    component, open_, active = np.arange(size), np.ones(size, bool), np.arange(size)
    while len(active):
        own = component[active]
        first = np.flatnonzero(np.r_[True, np.diff(group[active]) != 0])
        weight = np.bincount(own, minlength=size)[own] * size + own
        largest = np.repeat(np.maximum.reduceat(weight, first) % size, np.diff(np.r_[first, len(active)]))
        waiting = active[open_[active] & (own != largest)]
        groups, at = np.unique(group[waiting], return_index=True)
        active = active[np.isin(group[active], groups)]
        if len(active):
            chosen = waiting[at]
            open_[chosen] = False
            against = chosen[np.searchsorted(groups, group[active])]
            apart = component[active] != component[against]
            row, against = active[apart], against[apart]
            near = similarity(sketch[row], sketch[against], n[row], n[against]) >= NEAR
            to = np.arange(size)
            to[component[row[near]]] = component[against[near]]
            component = to[component]
    least = np.full(size, size)
    np.minimum.at(least, component, np.arange(size))
    return least[component]


def _link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect similar members of each bucket. Rows come sorted by bucket; the last
    bucket of a batch waits for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is None:
            ready = waiting
        elif not batch.num_rows:
            continue
        else:
            bucket = np.asarray(batch.column("bucket"))
            begin = int(np.searchsorted(bucket, bucket[-1]))
            if not begin and waiting and waiting[-1].column("bucket")[-1].as_py() == bucket[0]:
                waiting.append(batch)
                continue
            ready, waiting = [*waiting, batch.slice(0, begin)], [batch.slice(begin)]
        table = pa.Table.from_batches(ready) if ready else None
        if table:
            bucket = np.asarray(table.column("bucket"))
            same = np.r_[False, bucket[1:] == bucket[:-1]]
            several = np.flatnonzero(same | np.r_[same[1:], False])
            table, bucket = table.take(several), bucket[several]
            sketch = np.frombuffer(b"".join(table.column("registers").to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
            ids = np.asarray(table.column("id"))
            to = _connect(bucket, np.asarray(table.column("n")).astype(float), sketch)
            linked = np.flatnonzero(to != np.arange(len(to)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[to[linked]])], ["a", "b"])


def _link_group(percent: int):
    """Links among a group's members. Rows with `asked` are compared with all
    others; the search stops for members that are connected already."""
    def run(table: pa.Table) -> pa.Table:
        ids = np.asarray(table.column("id"))
        asked = np.asarray(table.column("asked"))
        sets = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        n = np.array([len(x) for x in sets])
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        own = np.split(codes, np.cumsum(n)[:-1])
        flag = np.zeros(len(distinct), bool)
        found = [(ids[:0], ids[:0])]
        everyone = bool(asked.all())
        rest = np.arange(len(ids))
        active, codes, begin = rest, codes, np.cumsum(n) - n
        free = np.ones(len(ids), bool)
        queue: list = []
        todo = iter(np.flatnonzero(asked))
        while True:
            if queue:
                i = queue.pop()
            elif (i := next((x for x in todo if free[x] or not everyone), None)) is None:
                break
            free[i] = False
            if everyone and free[active].sum() * 2 < len(active):
                active = active[free[active]]
                if not len(active):
                    break
                codes = np.concatenate([own[x] for x in active])
                begin = np.cumsum(n[active]) - n[active]
            flag[own[i]] = True
            common = np.add.reduceat(flag[codes], begin, dtype=np.int64)
            flag[own[i]] = False
            linked = active[(100 * common >= percent * (n[i] + n[active] - common)) & (active != i)]
            if everyone:
                linked = linked[free[linked]]
                free[linked] = False
                queue.extend(linked)
            found.append((np.full(len(linked), ids[i]), ids[linked]))
        a, b = (np.concatenate([x[k] for x in found]) for k in (0, 1))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _block_counts(clusters: DataFrame, sizes: DataFrame, block: int, shingles: int) -> DataFrame:
    """Blocks of each cluster (cluster, id), by its members and by the sum of their set sizes (id, n)."""
    return clusters.hint("merge").join(sizes, "id").groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / block), F.ceil(F.sum("n") / shingles)).alias("blocks"))


def _in_turn(waiting: DataFrame, reach: int, block: int, shingles: int) -> DataFrame:
    """Members to compare next: up to `reach` of each component.

    Of a cluster they are no more than a block holds, but one at least.
    `waiting`: cluster, component, id, n.
    """
    in_turn = Window.partitionBy("cluster", "component").orderBy(F.xxhash64("id"), "id")
    in_all = Window.partitionBy("cluster").orderBy("turn", "id")
    return (waiting.withColumn("turn", F.row_number().over(in_turn)).filter(F.col("turn") <= reach)
            .withColumns({"place": F.row_number().over(in_all),
                          "total": F.sum("n").over(in_all.rowsBetween(Window.unboundedPreceding, 0))})
            .filter((F.col("place") == 1) | (F.col("place") <= block) & (F.col("total") <= shingles)).select("id"))


def _exact_links(members: DataFrame, percent: int, block: int, shingles: int) -> DataFrame:
    """Links that connect all members of a cluster that links of full sets connect.

    `members`: cluster, id, shingles, blocks. Each block of a cluster is searched
    by itself. Where a cluster has several blocks, members outside its largest
    component so far are then compared with all blocks, a bounded number at a
    time, until each of them has been: every link between two components has an
    end outside the largest one.
    """
    link = _link_group(percent)
    schema = "a long, b long"
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    links = save(dealt.withColumn("asked", F.lit(True)).groupBy("cluster", "block").applyInArrow(link, schema), "exact")
    split = dealt.filter("blocks > 1")
    if split.isEmpty():
        return links
    done, reach = None, 32
    while True:
        state = (split.select("cluster", "id", (F.octet_length("shingles") / 8).cast("long").alias("n"))
                 .dropDuplicates(["cluster", "id"]).join(connected_components(links), "id", "left")
                 .withColumn("component", F.coalesce("component", "id")))
        largest = (state.groupBy("cluster", "component").count()
                   .groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
        waiting = state.join(largest, "cluster").filter("component <> largest")
        if done is not None:
            waiting = waiting.join(done, "id", "left_anti")
        chosen = save(_in_turn(waiting, reach, block, shingles), "chosen")
        if chosen.isEmpty():
            return links
        questions = (split.join(chosen, "id", "left_semi")
                     .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
                     .withColumn("asked", F.lit(True)))
        found = (split.join(questions.select("cluster").distinct(), "cluster", "left_semi")
                 .withColumn("asked", F.lit(False)).unionByName(questions)
                 .groupBy("cluster", "block").applyInArrow(link, schema))
        links = links.unionByName(save(found.filter("a <> b"), "exact"))
        done = chosen if done is None else done.unionByName(chosen)
        reach *= 8


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75,
                    width: int = 5, block: int = BLOCK, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Component of linked documents for every row of `docs`.

    Words are stretches without blanks, A-Z in lower case; a document's set has
    its distinct shingles of `width` words, or its whole sequence if that is
    shorter. Documents are linked from `percent` % Jaccard similarity on.
    Returns id_column, n_shingles, component_id (smallest id reachable) and kept
    (the document is that smallest one), a row for each input row.

    Null and blank texts have an empty set and are linked with nothing. Rows
    with one id count as one document; rows without an id are kept, with a null
    component. Other columns are ignored, whatever their names.
    """
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sketches = save(rows.mapInArrow(
        _sketches(width), "id long, n long, one long, two long, registers binary, bands binary"), "sketches")
    same = ["n", "one", "two"]
    sets = save(sketches.filter("n > 0 and id is not null").groupBy(*same).agg(
        F.min("id").alias("set_id"), F.first("registers").alias("registers"), F.first("bands").alias("bands")), "sets")
    banded = (sets.select(F.col("set_id").alias("id"), "n", "registers", "bands",
                          F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
              .withColumn("bucket", F.xxhash64("band", F.substr("bands", F.col("band") * 2 * ROWS + 1, F.lit(2 * ROWS))))
              .select("bucket", "id", "n", "registers"))
    similar = banded.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(_link_buckets,
                                                                                          "a long, b long")
    below = connected_components(similar)
    clusters = below.select("id", F.col("component").alias("cluster")).unionByName(
        below.select(F.col("component").alias("id"), F.col("component").alias("cluster")).distinct())
    sizes = _block_counts(clusters, sets.select(F.col("set_id").alias("id"), "n"), block, block_shingles)
    # The clusters' table grows with the documents, so it is never broadcast.
    members = save(rows.hint("merge").join(clusters.join(sizes, "cluster"), "id")
                   .mapInArrow(_members(width), "cluster long, id long, blocks long, shingles binary"), "members")
    links = _exact_links(members, percent, block, block_shingles)
    own, shared = _own_sets(sketches, sets.select("set_id", *same), same)
    found = connected_components(links.unionByName(shared)).withColumnRenamed("id", "set_id")
    component = F.coalesce("component", "set_id", "id")
    return own.join(found, "set_id", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def _own_sets(sketches: DataFrame, sets: DataFrame, same: list[str]) -> tuple[DataFrame, DataFrame]:
    """Each row's representative (id, n, set_id), and links (a, b) between those that rows of one id have."""
    own = save(sketches.select("id", *same).join(sets, same, "left")
               .select("id", "n", F.when(F.col("id").isNotNull(), F.col("set_id")).alias("set_id")), "own_sets")
    several = save(own.groupBy("id").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most"),
                                         (F.count("set_id") < F.count("*")).alias("blank"))
                   .filter("least < most or least is not null and blank").select("id", "least"), "repeated_ids")
    shared = own.join(several, "id").select(F.col("set_id").alias("a"), F.col("least").alias("b")).filter("a <> b")
    if several.isEmpty():
        return own, shared
    return own.join(several, "id", "left").select("id", "n", F.coalesce("set_id", "least").alias("set_id")), shared


def _members(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            values, first = shingle_sets(piece.column("text"), width)
            table = pa.table({k: piece.column(k) for k in ("cluster", "id", "blocks")}
                             | {"shingles": pa.array([values[a:b].tobytes() for a, b in zip(first, first[1:])],
                                                     pa.binary())})
            yield from table.filter(pa.array(np.diff(first) > 0)).to_batches()
    return run


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the documents table, five-word shingles, 75 % similarity."""
    return near_duplicates(read_table(spark, root, "documents"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each component its smallest id stays.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    dropped = near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    repeated = save(docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id"),
                    "repeated")
    if repeated.isEmpty():
        return left
    return left.join(repeated, "doc_id", "left_anti").unionByName(
        left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
