"""Near-duplicate detection with b-bit MinHash and exact confirmation.

A document is the set of its distinct shingles (runs of consecutive words). Two documents are linked when
their sets' Jaccard similarity reaches the threshold; components of linked documents are groups.

1. Documents with equal sets are one class from here on, led by the smallest id.
2. Each class gets 128 minima. Bands of four whole minima are candidate keys: two sets of similarity 0.8 share
   none of the 32 keys with probability 5e-8.
3. Of each minimum the lowest four bits are kept, packed into 64 bytes. Inside a key's group, signatures are
   compared by bit counts, and the share of equal values is corrected for chance equality. Pairs estimated
   well below the threshold are dropped. What remains of a group leaves the task as a spanning forest.
4. Forests joined over all keys give clusters. Inside a cluster, full shingle sets are compared, and again only
   a spanning forest of the confirmed links is kept; its components are the result.

Groups and clusters of any size are cut into tiles, and each pair of tiles is one task's work, so no group is
gathered in one place and no list of all its pairs is ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.tables import stored
from tracklink.llm.word_hashes import Words, mixed, not_space, word_runs
from tracklink.session import ship_package

MINIMA, BAND, BITS = 128, 4, 4
#: How far an estimate may lie below the threshold before a pair is dropped: over five standard deviations.
MARGIN = 0.2
#: Most rows of a tile, and most shingles of a tile of full sets.
TILE_ROWS, TILE_SHINGLES = 2048, 1 << 20
#: Full sets compared with all others of a task at a time.
STRIP = 256
#: Bits of the table that keeps unclustered texts out of a shuffle: 2 MB.
MARKS = 1 << 24

_SEEDS = np.random.default_rng(7).integers(0, 1 << 31, size=(2, MINIMA), dtype=np.uint64).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] * np.uint32(2) + np.uint32(1), _SEEDS[1]


def shingle_sets(run: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(all rows' distinct shingle hashes, sorted within a row; first index of each row and the end)."""
    at, values = run.grams(n)
    rows = run.row[at]
    words = np.diff(run.first)
    short = np.flatnonzero((words > 0) & (words < n))
    if len(short):
        whole = []
        for r in short:
            a, b = run.first[r], run.first[r + 1]
            part = Words(run.data, run.start[a:b], run.end[a:b], run.row[a:b], run.value[a:b], run.first, run.rows)
            whole.append(part.grams(int(b - a))[1][0] ^ np.uint64(b - a))
        rows, values = np.concatenate([rows, short]), np.concatenate([values, np.array(whole, dtype=np.uint64)])
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    rows, values = rows[new], values[new]
    return values, np.searchsorted(rows, np.arange(len(words) + 1))


def minima(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The ``MINIMA`` minima of each non-empty set (rows of the result)."""
    out = np.empty((len(first) - 1, MINIMA), dtype=np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    # A few thousand shingles at a time stay in the processor's cache over all hash functions.
    at = 0
    while at < len(out):
        to = max(at + 1, int(np.searchsorted(first, first[at] + 16384, "right")) - 1)
        part, begins = short[first[at]:first[to]], first[at:to] - first[at]
        for k in range(MINIMA):
            out[at:to, k] = np.minimum.reduceat(part * _FACTORS[k] + _SHIFTS[k], begins)
        at = to
    return out


def packed(low: np.ndarray) -> np.ndarray:
    """The lowest four bits of each minimum, sixteen to a 64-bit word."""
    parts = (low & np.uint32((1 << BITS) - 1)).astype(np.uint64).reshape(len(low), -1, 64 // BITS)
    return np.bitwise_or.reduce(parts << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=2)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of packed signatures, corrected for values that are equal by chance."""
    apart = a ^ b
    apart |= apart >> np.uint64(2)
    apart |= apart >> np.uint64(1)
    apart &= np.uint64(0x1111111111111111)
    equal = 1 - np.bitwise_count(apart).sum(axis=-1) / MINIMA
    chance = 1 / (1 << BITS)
    return (equal - chance) / (1 - chance)


_SKETCH = "id bigint, n_shingles bigint, class binary, keys array<bigint>, signature binary"


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    flags = not_space()
    for batch in batches:
        ids = batch.column("id")
        for run in word_runs(batch.column("text"), flags):
            values, first = shingle_sets(run, shingle_words)
            size = np.diff(first)
            full = np.flatnonzero(size)
            begins = first[:-1][full]
            classes = np.zeros((len(size), 2), dtype=np.uint64)
            keys: list = [None] * len(size)
            signatures: list = [None] * len(size)
            if len(full):
                # Sums of two independent mixings of the hashes name a set with 128 bits.
                classes[full, 0] = np.add.reduceat(mixed(values + np.uint64(1)), begins)
                classes[full, 1] = np.add.reduceat(mixed(values ^ np.uint64(0x5851F42D4C957F2D)), begins)
                low = minima(values, np.append(begins, len(values)))
                bands = low.reshape(len(full), -1, BAND).astype(np.uint64)
                key = np.zeros(bands.shape[:2], dtype=np.uint64) + np.arange(bands.shape[1], dtype=np.uint64)
                for k in range(BAND):
                    key = mixed(key ^ bands[:, :, k])
                signature = packed(low)
                for i, row in enumerate(full):
                    keys[row], signatures[row] = key[i].view(np.int64), signature[i].tobytes()
            yield pa.RecordBatch.from_arrays(
                [ids.slice(run.rows.start, len(run.rows)), pa.array(size), pa.array([c.tobytes() for c in classes], pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
                names=["id", "n_shingles", "class", "keys", "signature"])


def _labels(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray | None = None) -> np.ndarray:
    """The smallest index connected with each of ``n`` nodes by the edges (a, b)."""
    label = np.arange(n) if label is None else label
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label != label[label]).any():
            label = label[label]


def _groups(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal ``columns`` from sorted batches, many small groups at a time."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not len(table):
            continue
        table = table if rest is None else pa.concat_tables([rest, table])
        same = np.ones(len(table), dtype=bool)
        for c in columns:
            values = table.column(c).to_numpy()
            same &= values == values[-1]
        cut = len(table) - int(same.sum())
        if cut:
            yield table.slice(0, cut)
        rest = table.slice(cut)
    if rest is not None and len(rest):
        yield rest


def _starts(table: pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    """Index of the first row of each group of a sorted table, and the end."""
    new = np.ones(len(table), dtype=bool)
    new[1:] = False
    for c in columns:
        values = table.column(c).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), len(table))


def _forest(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """Links of every id with the smallest one of its tree.

    Alike texts share many keys. With the smallest id as root, trees of different keys repeat the same few links, of which
    one is kept, instead of adding new ones with every key.
    """
    root = ids.copy()
    np.minimum.at(root, label, ids)
    root = root[label]
    child = np.flatnonzero(ids != root)
    return pa.RecordBatch.from_arrays([pa.array(ids[child]), pa.array(root[child])], names=["u", "v"])


TILE = ("group", "left", "right")


def _alike(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the pairs whose estimated similarity is at least ``least``."""
    for table in _groups(batches, TILE):
        starts = _starts(table, TILE)
        ids = table.column("id").to_numpy()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        end = np.repeat(starts[1:], np.diff(starts))
        label, at, step = np.arange(len(ids)), np.arange(len(ids)), 1
        # All groups at once: each row against the one after it, then the second after it, and so on.
        while len(at := at[at + step < end[at]]):
            apart = at[label[at] != label[at + step]]
            near = apart[estimate(signatures[apart], signatures[apart + step]) >= least]
            if len(near):
                label = _labels(len(ids), near, near + step, label)
            step += 1
        yield _forest(ids, label)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Spanning forests of the pairs whose full sets reach ``percent`` of similarity."""
    for table in _groups(batches, TILE):
        starts = _starts(table, TILE)
        ids = table.column("id").to_numpy()
        sets = table.column("shingles").to_pylist()
        label = np.arange(len(ids))
        for a, b in zip(starts[:-1], starts[1:]):
            if b - a > 1:
                for i, j in linked([np.frombuffer(s, dtype=np.uint64) for s in sets[a:b]], percent):
                    label = _labels(len(ids), i + a, j + a, label)
        yield _forest(ids, label)


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of sets of distinct values with 100 * intersection >= percent * union, a strip of rows at a time.

    Only the sizes of intersections are held for all pairs, in four bytes each.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    strips = [slice(k, k + STRIP) for k in range(0, len(sets), STRIP)]
    if len(sets) == 2:
        common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))], [0, 0]])
    else:
        values, column = np.unique(np.concatenate(sets), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.int32)
        width = max(256, (1 << 22) // len(sets))
        for low in range(0, len(values), width):
            a, b = np.searchsorted(column, [low, low + width])
            part = np.zeros((len(sets), min(width, len(values) - low)), dtype=np.float32)
            part[row[a:b], column[a:b] - low] = 1
            for strip in strips:
                common[strip, strip.start:] += (part[strip] @ part[strip.start:].T).astype(np.int32)
    for strip in strips:
        shared = common[strip, strip.start:].astype(np.int64)
        union = sizes[strip, None] + sizes[None, strip.start:] - shared
        i, j = np.nonzero(np.triu(100 * shared >= percent * union, 1))
        if len(i):
            yield i + strip.start, j + strip.start


def _tiled(rows: DataFrame, tiles) -> DataFrame:
    """Each row once for every pair of tiles that its own tile is part of."""
    rows = rows.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1))
    return (rows.withColumn("other", other).withColumn("left", F.least("tile", "other"))
            .withColumn("right", F.greatest("tile", "other")).drop("tiles", "tile", "other"))


def _by_tile(rows: DataFrame, work: Callable) -> DataFrame:
    spread = rows.repartition(*TILE).sortWithinPartitions(*TILE)
    return spread.mapInArrow(work, "u bigint, v bigint")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of the nodes of ``edges`` (u, v): component is the smallest node reachable.

    Each round gives every node the smallest label among itself and its neighbours, then replaces labels by
    their own labels. A hot node's neighbours are reduced by partial aggregates.
    """
    both = stored(edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct(), "links")
    labels = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("u").alias("v"), F.col("label").alias("l")), "v")
                .select("u", "l").unionByName(labels.select("u", F.col("label").alias("l")))
                .groupBy("u").agg(F.min("l").alias("near")))
        jump = near.join(labels.select(F.col("u").alias("near"), F.col("label").alias("far")), "near")
        old = labels.select("u", F.col("label").alias("old"))
        new = stored(jump.select("u", F.least("near", "far").alias("label")).join(old, "u"), "labels")
        labels = new.select("u", "label")
        if new.filter("label != old").isEmpty():
            return labels.select(F.col("u").alias("node"), F.col("label").alias("component"))


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row per input row: (id, n_shingles, component_id, kept).

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text with fewer words than
    a shingle is one shingle; a NULL text or one without words has an empty set and is linked with nothing.
    ``component_id`` is the smallest id reachable over links, ``kept`` whether it is the row's own. Ids name
    documents: rows repeating an id count as one document with several sets. Rows with a NULL id are never
    linked; they have a NULL component and are kept. Other columns are not read.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(rows.mapInArrow(lambda batches: _sketch(batches, shingle_words), _SKETCH), "sketches")
    sets = sketches.filter("n_shingles > 0 and id is not null")
    leaders = sets.groupBy("class").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("copies"))
    leaders = stored(leaders, "classes")
    # Joined by id too, so that a class of very many copies is spread over tasks.
    leading = leaders.select("class", F.col("leader").alias("id"))
    classes = stored(sets.join(leading, ["class", "id"], "left_semi").select("id", "n_shingles", "keys", "signature", "class")
                     .dropDuplicates(["id", "class"]), "leaders")

    keyed = classes.select("id", F.explode("keys").alias("group"))
    shared = stored(keyed.groupBy("group").agg(F.count(F.lit(1)).alias("members")).filter("members > 1"), "shared-keys")
    members = keyed.join(shared, "group").join(classes.select("id", "signature"), "id")
    tiles = F.ceil(F.col("members") / TILE_ROWS)
    least = percent / 100 - MARGIN
    forest = _by_tile(_tiled(members, tiles).select("id", "signature", *TILE), lambda batches: _alike(batches, least))
    clusters = components(forest)

    clustered = clusters.select(F.col("node").alias("id"), F.col("component").alias("group"))
    clustered = stored(clustered.join(stored(cluster_tiles(clustered, classes), "cluster-sizes"), "group"), "clusters")
    full = _listed(rows, clustered).join(clustered, "id").select("id", "text", "group", "tiles")
    full = full.mapInArrow(lambda batches: _sets(batches, shingle_words), "id bigint, group bigint, tiles bigint, shingles binary")
    links = _by_tile(_tiled(full, F.col("tiles")).select("id", "shingles", *TILE), lambda batches: _confirmed(batches, percent))
    found = components(links)

    copies = sets.select("id", "class").join(leaders.filter("copies > 1").select("class", "leader"), "class").filter(
        "id != leader").select("id", "leader")
    return _assigned(sketches, copies, found, id_col)


def cluster_tiles(clustered: DataFrame, sets: DataFrame) -> DataFrame:
    """(group, tiles): into how many tiles the full sets of each cluster are cut.

    Both shingles and rows of a tile are bounded: many short texts have few shingles but as many pairs as long ones.
    """
    tiles = F.greatest(F.ceil(F.sum("n_shingles") / TILE_SHINGLES), F.ceil(F.count(F.lit(1)) / TILE_ROWS))
    return clustered.join(sets.select("id", "n_shingles"), "id").groupBy("group").agg(tiles.alias("tiles"))


def _listed(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` without most of those whose id is not among ``nodes``, found without shuffling texts.

    A table of ``MARKS`` bits, set where the hash of a node falls, is sent to all tasks. It has at most 512 rows of
    4 KB: with very many nodes it lets all rows pass, and the join that follows decides in any case.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(MARKS)) + 1  # Spark's bitmaps count from 1
    marks = (nodes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")))
    placed = rows.withColumn("bucket", F.bitmap_bucket_number(place)).withColumn("bit", F.bitmap_bit_position(place))
    is_set = F.expr("shiftright(cast(conv(hex(substring(bits, cast(bit div 8 + 1 as int), 1)), 16, 10) as int), cast(bit % 8 as int)) & 1 = 1")
    return placed.join(F.broadcast(marks), (F.col("bucket") == F.col("part")) & is_set, "left_semi").drop("bucket", "bit")


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    flags = not_space()
    for batch in batches:
        for run in word_runs(batch.column("text"), flags):
            values, first = shingle_sets(run, shingle_words)
            part = [batch.column(c).slice(run.rows.start, len(run.rows)) for c in ("id", "group", "tiles")]
            sets = pa.array([values[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*part, sets], names=["id", "group", "tiles", "shingles"])


def _assigned(sketches: DataFrame, copies: DataFrame, found: DataFrame, id_col: str) -> DataFrame:
    """Every row with its component: by its own id, or by the id that leads its class."""
    led = copies.join(found.select(F.col("node").alias("leader"), "component"), "leader", "left").select(
        "id", F.coalesce("component", "leader").alias("component"))
    known = led.unionByName(found.select(F.col("node").alias("id"), "component")).groupBy("id").agg(F.min("component").alias("component"))
    rows = sketches.select("id", "n_shingles").join(known, "id", "left")
    component = F.coalesce("component", "id")
    return rows.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                       F.col("id").eqNullSafe(component).alias("kept"))


def one_of_each_group(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, columns unchanged.

    The document with the smallest id stays. Of rows repeating an id one stays; rows with a NULL id all do.
    """
    dropped = near_groups(docs, shingle_words, percent, id_col, text_col).filter("not kept").select(
        F.col(id_col).alias("__dropped")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("__id"))
    rest = rows.join(dropped, F.col("__id") == F.col("__dropped"), "left_anti")
    unique = F.coalesce(F.col("__id").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    return rest.withColumn("__unique", unique).dropDuplicates(["__unique"]).select("doc.*")
