"""Near duplicates: a chosen-path similarity join of word-shingle sets, then exact links.

1. Every distinct set gets a sketch of minwise tokens. Independent trees branch sets by
   tokens chosen for the node they are in; sets that share a path meet in its node.
2. Nodes with few sets are compared exhaustively by sketch, larger ones branch again. Sets
   that look alike, with room for the sketches' error, form clusters.
3. Full sets are compared within clusters only; links at or above the similarity remain. In
   large clusters, sets outside the main component are compared with those they share one of
   their rarest shingles with.

What may be missed is a pair that meets in no tree: at a similarity of 0.8 some 1 in 10,000.
A component is then still found through any other of its links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.components import connected_components, small
from driftwatch.llm.flat_text import binary_array, flat_slices, mix, span_hashes
from driftwatch.session import materialize

SKETCH = 96
TREES = 9
DEPTH = 2
#: Of the nodes of a path, so many more branch into two than similar sets get lost by one token.
SECOND_BRANCH = 0.25
#: Sets that are compared with one another in one group.
GROUP = 1000
LEADERS = 200
DEEPEST = 10
#: Depths below a large node that are looked at together.
LEVELS = 4
#: Of the smallest large cluster, so many sets tell which shingles are common.
SAMPLED = 20
COMMON = 2_000_000
#: Bands of set sizes for each factor of e: some 5 % wide.
SIZE_BANDS = 20
#: Links below the similarity by so many standard errors of a sketch still count as alike.
ERRORS = 4

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 31, SKETCH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word shingles of each text, and each text's offsets in them.

    A-Z count as small letters; words are parted by blanks, tabs and line ends. A text with
    fewer words has all of them as one shingle, one without words has none.
    """
    data = data + ((data >= 0x41) & (data <= 0x5A)) * np.uint8(0x20)
    inside = ~((data == 0x20) | ((data >= 0x09) & (data <= 0x0D)))
    bounds = np.zeros(len(data) + 1, bool)
    bounds[offsets] = True
    after_gap = np.append(True, ~inside[:-1])[: len(data)]
    before_gap = np.append(~inside[1:], True)[: len(data)]
    starts = np.flatnonzero(inside & (after_gap | bounds[:-1]))
    ends = np.flatnonzero(inside & (before_gap | bounds[1:])) + 1
    first = np.searchsorted(starts, offsets)
    counts = np.diff(first)
    hashes = span_hashes(data, starts, ends)
    joined = np.zeros(len(hashes), np.uint64)
    text_end = np.repeat(first[1:], counts)
    place = np.arange(len(hashes))
    for i in range(words):
        there = np.flatnonzero(place + i < text_end)
        joined[there] = mix(joined[there] + hashes[there + i] + np.uint64(i + 1))
    whole = (place + words <= text_end) | ((np.repeat(counts, counts) < words) & (place == np.repeat(first[:-1], counts)))
    return joined[whole], np.concatenate([[0], np.cumsum(whole)])[first]


def _paths(tokens: np.ndarray) -> list[list[int]]:
    """Nodes at the first depth of all trees for each row of minwise tokens."""
    rows = np.arange(len(tokens))
    found_rows, found = [], []
    for tree in range(TREES):
        level = [(rows, mix(np.full(len(rows), tree + 1, np.uint64)))]
        for _ in range(DEPTH):
            level = [branch for members, nodes in level for branch in _branch(members, nodes, tokens)]
        for members, nodes in level:
            found_rows.append(members)
            found.append(nodes)
    members, nodes = np.concatenate(found_rows), np.concatenate(found)
    order = np.argsort(members, kind="stable")
    cuts = np.searchsorted(members[order], np.arange(1, len(tokens)))
    return [part.tolist() for part in np.split(nodes[order].view(np.int64), cuts)]


def _branch(members: np.ndarray, nodes: np.ndarray, tokens: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The children that sets go to: each node chooses the token, and some nodes a second one."""
    choice = mix(nodes)
    branches = []
    for second in (False, True):
        taking = (choice >> np.uint64(32)) < np.uint64(int(SECOND_BRANCH * (1 << 32))) if second else np.ones(len(nodes), bool)
        at = ((choice[taking] >> np.uint64(8 if second else 0)) % np.uint64(tokens.shape[1])).astype(np.int64)
        token = tokens[members[taking], at].astype(np.uint64)
        branches.append((members[taking], mix(nodes[taking] + mix(token + (at.astype(np.uint64) << np.uint64(32))))))
    return branches


def sketches(docs: DataFrame, words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document the size, a digest and a sketch of its set, and its first nodes."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for data, offsets in flat_slices(batch.column(1)):
                shingles, bounds = shingle_sets(data, offsets, words)
                full = np.flatnonzero(np.diff(bounds))
                tokens = np.zeros((len(offsets) - 1, SKETCH), np.uint32)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for i in range(SKETCH if len(full) else 0):
                    tokens[full, i] = np.minimum.reduceat(short * _MULTIPLIERS[i], bounds[full])
                sets = [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [
                    batch.column(0).slice(done, len(sets)),
                    pa.array([len(one) for one in sets], pa.int64()),
                    pa.array([hashlib.blake2b(one.tobytes(), digest_size=16).digest() for one in sets], pa.binary()),
                    binary_array((tokens >> np.uint32(3)).astype(np.uint8).ravel(), np.arange(len(sets) + 1) * SKETCH),
                    pa.array(_paths(tokens), pa.list_(pa.int64())),
                ]
                done += len(sets)
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_key", "sketch", "nodes"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(sketch, "id long, n_shingles long, set_key binary, sketch binary, nodes array<long>")


def _blocks(size: Column, key: Column, seed: Column) -> Column:
    """Blocks of a large group that a member goes to: one, or all of them for its leaders."""
    blocks = F.ceil(size / GROUP)
    leads = F.pmod(F.xxhash64(key, seed, F.lit("leader")), size) < LEADERS
    return F.when(leads, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(F.pmod(F.xxhash64(key, seed), blocks)))


def _nodes_below(nodes: pa.Array, kept: pa.Array) -> pa.Array:
    """The nodes of the next ``LEVELS`` depths that a set goes to from a node, by its sketch."""
    tokens = np.frombuffer(b"".join(kept.to_pylist()), np.uint8).reshape(-1, SKETCH)
    rows, parents, found = np.arange(len(tokens)), nodes.to_numpy().view(np.uint64), []
    for level in range(LEVELS):
        branches = _branch(np.arange(len(rows)), parents, tokens[rows])
        taken, children = (np.concatenate(side) for side in zip(*branches))
        rows, above, parents = rows[taken], parents[taken], children
        found.append((rows, above.view(np.int64), children.view(np.int64), np.full(len(rows), level == LEVELS - 1)))
    owner, *columns = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(owner, kind="stable")
    items = pa.StructArray.from_arrays([pa.array(column[order]) for column in columns], ["parent", "node", "last"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(len(tokens) + 1)).astype(np.int32)), items)


def _leaf_nodes(sets: DataFrame) -> DataFrame:
    """``node``, ``id``, ``n_shingles``, ``sketch`` of every set in every node to compare.

    Nodes above ``GROUP`` sets branch again by tokens of the sketch; the sizes of several depths
    are counted at once. A node that the deepest branches still don't part holds sets that are
    nearly all alike: it is cut into blocks that share leaders, through which the blocks'
    clusters join.
    """

    def large_nodes(rows: DataFrame) -> DataFrame:
        return materialize(rows.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > GROUP))

    nodes_below = F.arrow_udf(_nodes_below, "array<struct<parent: long, node: long, last: boolean>>")
    columns = ["node", "id", "n_shingles", "sketch"]
    all_ = sets.select(F.explode("nodes").alias("node"), *columns[1:])
    large = large_nodes(all_)
    if large.isEmpty():
        return all_
    sized = all_.join(small(large), "node", "left")
    leaves = sized.where("size is null").select(columns)
    open_ = sized.where("size is not null")
    for _ in range(DEPTH, DEEPEST, LEVELS):
        open_ = materialize(open_.select(columns))
        below = open_.select(*columns[1:], F.explode(nodes_below("node", "sketch")).alias("below")).select(*columns[1:], "below.*")
        large = materialize(large.unionByName(large_nodes(below)))
        known = small(large)
        # Sets are compared in the first node on their way that isn't large.
        reached = below.join(known.select(F.col("node").alias("parent")), "parent", "left_semi").join(known, "node", "left")
        leaves = leaves.unionByName(reached.where("size is null").select(columns))
        open_ = reached.where("last and size is not null")
    dealt = open_.withColumn("block", F.explode(_blocks(F.col("size"), F.col("id"), F.col("node"))))
    return leaves.unionByName(dealt.withColumn("node", F.xxhash64("node", "block")).select(columns))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of each value of the first column, which is sorted; single rows are left out."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        cuts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]).tolist()
        if held and held[0].column(0)[0].as_py() != keys[0]:
            yield from _together(held)
            held = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            if last == len(keys):
                held.append(batch.slice(first))
            elif held:
                yield from _together([*held, batch.slice(first, last - first)])
                held = []
            elif last - first > 1:
                yield batch.slice(first, last - first)
    yield from _together(held)


def _together(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if sum(batch.num_rows for batch in held) > 1:
        yield pa.concat_batches(held)


def _linked(count: int, alike) -> list[tuple[int, int]]:
    """Links that connect what ``alike(i, others)`` connects, each as (first found, other)."""
    links, left = [], np.arange(count)
    while len(left):
        start, left = int(left[0]), left[1:]
        open_ = [start]
        while open_ and len(left):
            near = alike(open_.pop(), left)
            for other in left[near].tolist():
                links.append((start, other))
                open_.append(other)
            left = left[~near]
    return links


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in (zip(*links) if links else ([], []))], ["a", "b"])


def alike_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between sets that look alike by their sketches."""
    least = similarity - ERRORS * math.sqrt(similarity * (1 - similarity) / SKETCH)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for run in _runs(batches):
            ids = run.column(1).to_pylist()
            sizes = run.column(2).to_numpy()
            tokens = np.frombuffer(b"".join(run.column(3).to_pylist()), np.uint8).reshape(-1, SKETCH)

            def alike(one: int, others: np.ndarray) -> np.ndarray:
                same = (tokens[others] == tokens[one]).sum(1) >= least * SKETCH
                small, large = np.minimum(sizes[others], sizes[one]), np.maximum(sizes[others], sizes[one])
                return same & (small >= similarity * large - 1e-6)

            links += [(ids[i], ids[j]) for i, j in _linked(len(ids), alike)]
            if len(links) > 50_000:
                yield _link_batch(links)
                links = []
        yield _link_batch(links)

    dealt = _leaf_nodes(sets).repartition("node").sortWithinPartitions("node")
    return dealt.mapInArrow(compare, "a long, b long")


def exact_links(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` of similar sets within each ``part`` of ``texts`` (``part``, ``id``, ``text``).

    They connect what all similar pairs of a part connect; a pair that others already connect
    may be left out.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            ids = run.column(1).to_pylist()
            sets = []
            for data, offsets in flat_slices(run.column(2)):
                shingles, bounds = shingle_sets(data, offsets, words)
                sets += [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            sizes = np.array([len(one) for one in sets])
            known, codes = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            marked = np.zeros(len(known), np.int32)

            def alike(one: int, others: np.ndarray) -> np.ndarray:
                others_size = sizes[others]
                near = np.minimum(others_size, sizes[one]) * 100 >= np.maximum(others_size, sizes[one]) * percent
                near &= others_size > 0
                mine = codes[starts[one] : starts[one] + sizes[one]]
                marked[mine] = 1
                for i in np.flatnonzero(near).tolist():
                    other = others[i]
                    both = int(marked[codes[starts[other] : starts[other] + sizes[other]]].sum())
                    near[i] = 100 * both >= percent * (int(sizes[one]) + int(sizes[other]) - both)
                marked[mine] = 0
                return near

            yield _link_batch([(ids[i], ids[j]) for i, j in _linked(len(ids), alike)])

    dealt = texts.select("part", "id", "text").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(build, "a long, b long")


def _common_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several of a sample of ``texts`` have, in order, and how many have them."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets in flat_slices(batch.column(0)):
                shingles, bounds = shingle_sets(data, offsets, words)
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    yield pa.RecordBatch.from_arrays([pa.array(np.unique(shingles[a:b]).view(np.int64))], ["shingle"])

    sampled = texts.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(max(1, GROUP // SAMPLED))) == 0)
    counts = sampled.select("text").mapInArrow(explode, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
    table = counts.where("n > 1").orderBy(F.desc("n"), "shingle").limit(COMMON).toArrow()
    shingles, n = (table.column(i).to_numpy() for i in range(2))
    order = np.argsort(shingles)
    return shingles[order], n[order]


def pairs_to_compare(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``id`` and ``part`` of the sets that may be similar to a loose one of another component.

    ``texts`` has ``id``, ``cluster``, ``component``, ``loose`` and ``text``. All sets order their
    shingles alike, rare ones first. Two sets have at most as many shingles in common as either
    has from their first common one on, which limits the size of the other (``room``). So no
    similar pair is missed, and sets that share a frequent passage only don't meet.
    """
    common, seen = _common_shingles(texts, words)
    shared = texts.sparkSession.sparkContext.broadcast((common, seen))

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value
        for batch in batches:
            done = 0
            for data, offsets in flat_slices(batch.column(3)):
                shingles, bounds = shingle_sets(data, offsets, words)
                rows, found = [], []
                for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                    own = np.unique(shingles[a:b]).view(np.int64)
                    times = np.zeros(len(own), np.int64)
                    if len(common):
                        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
                        times = np.where(common[at] == own, seen[at], 0)
                    room = (100 + percent) * np.arange(len(own), 0, -1) // percent - len(own)
                    room = room[room * 100 >= percent * len(own)]
                    order = np.lexsort((own, times))[: len(room)]
                    rows.append(np.full(len(room), done + row))
                    found.append((own[order], times[order] > 0, np.full(len(room), len(own)), room))
                done += len(offsets) - 1
                if not rows:
                    continue
                taken = pa.array(np.concatenate(rows))
                columns = [batch.column(i).take(taken) for i in range(3)] + [pa.array(np.concatenate(part)) for part in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "component", "shingle", "common", "n", "room"])

    def keys(of: DataFrame) -> DataFrame:
        schema = "id long, cluster long, component long, shingle long, common boolean, n long, room long"
        found = of.select("id", "cluster", "component", "text").mapInArrow(first_shingles, schema)
        return found.select("id", "component", F.xxhash64("cluster", "shingle").alias("key"), "common", "n", "room")

    def band(size: Column) -> Column:
        return F.floor(F.log(size) * SIZE_BANDS)

    loose = materialize(keys(texts.where("loose")))
    # Only sets of fitting sizes meet at a common shingle, which very many may have.
    least = F.greatest(F.ceil(F.col("n") * percent / 100), F.lit(1))
    bands = F.when(F.col("common"), F.sequence(band(least), band(F.col("room")))).otherwise(F.array(F.lit(0).cast("long")))
    asking = loose.select("key", F.explode(bands).alias("band"), F.col("id").alias("a"), F.col("component").alias("of"), F.col("n").alias("size"), F.col("room").alias("most"))
    asking = small(materialize(asking))
    fits = (F.col("n") <= F.col("most")) & (F.col("size") <= F.col("room")) & (F.col("component") != F.col("of"))
    pairs = None
    for others, once in ((loose, F.col("a") < F.col("id")), (keys(texts.where("not loose")), F.lit(True))):
        own_band = F.when(F.col("common"), band(F.col("n"))).otherwise(F.lit(0).cast("long"))
        met = others.withColumn("band", own_band).join(asking, ["key", "band"]).where(fits & once).select("a", F.col("id").alias("b"))
        pairs = met if pairs is None else pairs.unionByName(met)
    pairs = materialize(pairs.distinct())
    counts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).alias("blocks"))
    parts = pairs.join(counts, "a").withColumn("part", F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("blocks"))))
    return materialize(parts.select(F.col("b").alias("id"), "part").unionByName(parts.select(F.col("a").alias("id"), "part").distinct()))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles``, ``component`` and ``kept``.

    Documents are linked when their sets of ``words``-word shingles share at least ``percent``
    percent of their union. ``component`` is the smallest id reachable by links and ``kept``
    tells whether that is the document's own. Texts without words, null included, are linked
    with nothing. Rows that repeat an id are one document. Rows without an id join a
    component but never name one; alone they have none and are kept.
    """
    sketched = materialize(sketches(docs, words, id_col, text_col))
    filled = sketched.where(F.col("n_shingles") > 0)
    first = filled.groupBy("set_key").agg(F.min("id").alias("first_id"))
    one_each = filled.join(first, "set_key").where(F.col("id") == F.col("first_id")).drop("first_id")
    clusters = connected_components(alike_sets(one_each, percent / 100))

    # Every cluster's sets, its smallest one included, with the cluster's size.
    members = clusters.select("id", F.col("component").alias("cluster"))
    members = members.unionByName(members.select(F.col("cluster").alias("id"), "cluster").distinct())
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    members = materialize(members.join(sizes, "cluster"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    large = F.col("size") > GROUP
    seed = F.col("cluster")
    dealt = F.when(large, _blocks(F.col("size"), F.col("id"), seed)).otherwise(F.array(F.lit(0).cast("long")))
    parts = members.withColumn("block", F.explode(dealt)).select("id", F.xxhash64("cluster", "block").alias("part"))
    groups = connected_components(exact_links(rows.join(small(parts), "id"), words, percent))

    split = members.where(large)
    if not split.isEmpty():
        # In a large cluster, what isn't in its main component yet may be like any other set.
        placed = split.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        counted = placed.groupBy("cluster", "component").agg(F.count("*").alias("n"))
        main = counted.groupBy("cluster").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components"))
        placed = placed.join(main.where("components > 1"), "cluster")
        placed = materialize(placed.select("id", "cluster", "component", (F.col("component") != F.col("main")).alias("loose")))
        if not placed.isEmpty():
            meeting = pairs_to_compare(rows.join(small(placed), "id"), words, percent)
            more = exact_links(rows.join(small(meeting), "id"), words, percent)
            groups = connected_components(groups.toDF("a", "b").unionByName(more))

    named = first.join(groups.withColumnRenamed("id", "first_id"), "first_id", "left")
    named = named.select("set_key", F.coalesce("component", "first_id").alias("component"))
    documents = sketched.select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    result = documents.join(named, "set_key", "left").withColumn("component", F.coalesce("component", "id"))
    return result.select("id", "n_shingles", "component", F.col("id").eqNullSafe(F.col("component")).alias("kept"))
