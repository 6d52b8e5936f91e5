"""Near-duplicate documents: an exact Jaccard join of word n-gram sets over prefix trees.

Two documents link when their sets of distinct five-word shingles have a Jaccard similarity of at
least 0.75.  The join finds every link between different sets:

1. Shingles get one global order, rare ones first (frequent shingles are marked in a bitmap of fixed
   size, so the order is exact in use and cheap to share).
2. Equal sets become one node.  Where many nodes share two minimum hashes with the smallest node of
   their bucket, they form a crowd.  A crowd's sets are stored in prefix trees; one walk of a tree counts the
   overlaps with all members at once, shares those of common prefixes, and leaves a subtree when
   every member lacks too many of its tokens.  Only links that join two parts are passed on.
3. Two similar sets always share shingles in the first quarter of that order.  Nodes that do and aren't
   of one crowd are candidates; bounds on size, position and shared shingles drop hopeless ones.
4. Candidates are verified against a prefix tree of their ordered sets in the same way.
5. Links become components.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorwatch.llm.components import connected_components
from sensorwatch.llm.storage import CELL_BITS, cell_bitmap, has_cell, id_cell, stored
from sensorwatch.llm.wordhash import binaries, mix, shingle_sets, slices
from sensorwatch.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
FREQUENT = 8  # texts with a shingle, from which it is ordered last
BANDS = 8
CROWD = 8  # nodes with one minimum hash, from which they can form a crowd
CROWD_ROWS = 1024  # members of a crowd in one tree
PAIRS_PER_STEP = 1 << 20
BLOCK = 64
PREFIX_BYTES = 5
NO_ID = (1 << 63) - 1  # stands for a missing id, behind all others

_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
_BAND_COLUMNS = [f"band_{k}" for k in range(BANDS)]


def _cells(tokens: np.ndarray) -> np.ndarray:
    return (tokens & np.uint64((1 << CELL_BITS) - 1)).astype(np.int64)


def repeated_shingles(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: (cell, texts) of the shingles that several texts of a batch hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for part in slices([batch], "text") for s in shingle_sets(part.column("text"), size)]
            tokens = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            sets = None
            tokens.sort()
            starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else tokens
            counts = np.diff(starts, append=len(tokens))
            many = counts >= 2
            yield pa.record_batch([pa.array(_cells(tokens[starts[many].astype(np.int64)])),
                                   pa.array(counts[many].astype(np.int64))], ["cell", "texts"])

    return run


def ordered_set(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The set in global order: its value is the rank, frequent shingles with the top bit set."""
    top = has_cell(frequent, _cells(tokens)).astype(np.uint64) << np.uint64(63)
    return np.sort(tokens >> np.uint64(1) | top)


def _per_set(values: np.ndarray, sizes: np.ndarray, reduce: np.ufunc) -> np.ndarray:
    """``reduce`` over the values of each set, which lie one set after another; 0 for an empty set."""
    out, full = np.zeros(len(sizes), np.uint64), sizes > 0
    if full.any():
        out[full] = reduce.reduceat(values, (np.cumsum(sizes) - sizes)[full])
    return out.view(np.int64)


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key per set that does not depend on the order of its tokens."""
    sizes = np.array([len(s) for s in sets], np.int64)
    sums = _per_set(mix(np.concatenate(sets)), sizes, np.add) if sets else sizes
    return mix(sums.view(np.uint64) + sizes.astype(np.uint64)).view(np.int64)


def packed(tokens: np.ndarray) -> np.ndarray:
    """The first 40 bits of each token as a row of bytes: they keep the order, and a pair that only they join is dropped
    when it is verified."""
    return tokens.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :PREFIX_BYTES]


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // PREFIX_BYTES, 8), np.uint8)
    out[:, 8 - PREFIX_BYTES:] = np.frombuffer(data, np.uint8).reshape(-1, PREFIX_BYTES)
    return out.view(">u8").ravel().astype(np.uint64)


def prefix_length(n: int, percent: int) -> int:
    """So many first tokens of a set hold one of every set that is similar enough."""
    return n - -(-percent * n // 100) + 1


def signatures(size: int, percent: int, frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: per document its set's size and key, minimum hashes and ordered prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), size))
            sizes = np.array([len(s) for s in sets], np.int64)
            tokens, per_set = np.concatenate(sets), lambda values, reduce: _per_set(values, sizes, reduce)
            bands = [per_set(mix(tokens ^ s) >> np.uint64(1), np.minimum) for s in _SEEDS]
            prefixes = [packed(ordered_set(s, frequent.value)[:prefix_length(len(s), percent)] if len(s) else s) for s in sets]
            yield pa.record_batch([batch.column("id"), pa.array(sizes), pa.array(set_keys(sets)), binaries(prefixes),
                                   *map(pa.array, bands)], ["id", "n", "key", "prefix", *_BAND_COLUMNS])

    return run


def deal_prefixes(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: prefix tokens packed by bucket, with node, crowd, set size and position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = [unpacked(p) for p in batch.column("prefix").to_pylist()]
            if not prefixes:
                continue
            lengths = np.array([len(p) for p in prefixes])
            tokens = np.concatenate(prefixes)
            small = tokens.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - PREFIX_BYTES:]
            row = np.repeat(np.arange(len(prefixes)), lengths)
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            bucket = (tokens % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            bucket, row = bucket[order], row[order]
            cuts = np.flatnonzero(np.diff(bucket)) + 1
            node, kin, n = (batch.column(c).to_numpy()[row] for c in ("key", "kin", "n"))
            split = lambda x: binaries(np.split(x, cuts))
            yield pa.record_batch([pa.array(bucket[np.concatenate([[0], cuts])]), split(small[order]), split(node),
                                   split(kin), split(n.astype(np.int32)), split(place[order].astype(np.int32))],
                                  ["bucket", "tokens", "nodes", "kin", "sizes", "places"])

    return run


def _indexed(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different values, each entry's place among them, and where each value comes first."""
    different, first, index = np.unique(values, return_index=True, return_inverse=True)
    return different, index, first


def required_overlap(a, b, percent: int):
    """Least intersection of two sets of these sizes that are similar enough."""
    return -(-percent * (a + b) // (100 + percent))


def candidate_pairs(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Group function: pairs (a, b) of nodes of different crowds that share prefix tokens of the bucket.

    ``shared`` counts those tokens and ``lacking`` is how many a similar pair shares at least: the common
    tokens that aren't in both prefixes all lie behind the prefix of one of the two.
    """

    def run(table: pa.Table) -> pa.Table:
        get = lambda c, kind: np.frombuffer(b"".join(table.column(c).to_pylist()), kind)
        token, node, kin = unpacked(b"".join(table.column("tokens").to_pylist())), get("nodes", np.int64), get("kin", np.int64)
        size, place = get("sizes", np.int32).astype(np.int64), get("places", np.int32).astype(np.int64)
        order = np.lexsort((kin, token))
        token, node, kin, size, place = (x[order] for x in (token, node, kin, size, place))
        token_ends = np.concatenate([np.flatnonzero(token[1:] != token[:-1]) + 1, [len(token)]])
        kin_ends = np.concatenate([np.flatnonzero((token[1:] != token[:-1]) | (kin[1:] != kin[:-1])) + 1, [len(token)]])
        entry = np.arange(len(token))
        first = kin_ends[np.searchsorted(kin_ends, entry, "right")]
        count = token_ends[np.searchsorted(token_ends, entry, "right")] - first
        total = np.cumsum(count)
        nodes, index, firsts = _indexed(node)
        found, low = [], 0
        while low < len(token):
            base = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, base + PAIRS_PER_STEP, "right")))
            c = count[low:high]
            left = np.repeat(entry[low:high], c)
            right = np.arange(len(left)) - np.repeat(np.cumsum(c) - c, c) + np.repeat(first[low:high], c)
            # the shared token, and at most the shorter part before it and the shorter part after it
            most = np.minimum(place[left], place[right]) + np.minimum(size[left] - place[left], size[right] - place[right])
            ok = most >= required_overlap(size[left], size[right], percent)
            a, b = index[left[ok]], index[right[ok]]
            found.append(np.unique(np.minimum(a, b) * len(nodes) + np.maximum(a, b), return_counts=True))
            low = high
        pairs, inverse = np.unique(np.concatenate([p for p, _ in found] or [entry]), return_inverse=True)
        shared = np.bincount(inverse, np.concatenate([n for _, n in found] or [entry]), len(pairs)).astype(np.int64)
        a, b = pairs // max(1, len(nodes)), pairs % max(1, len(nodes))
        sizes = size[firsts]
        behind = np.maximum(sizes[a] - prefix_length(sizes[a], percent), sizes[b] - prefix_length(sizes[b], percent))
        return pa.table({"a": nodes[a], "b": nodes[b], "shared": shared,
                         "lacking": required_overlap(sizes[a], sizes[b], percent) - behind})

    return run


def tree_links(probe: np.ndarray, sets: dict[int, np.ndarray], percent: int) -> Iterator[int]:
    """Keys of the ordered sets whose similarity to the ordered set ``probe`` is at least ``percent``.

    The sets in lexicographic order are the leaves of a prefix tree in depth-first order.  ``overlap``
    holds, per depth of the present path, how many of its tokens the probe has; the next leaf keeps
    the part it shares.  A path that no set below it can complete is left at that depth.
    """
    n = len(probe)
    leaves = sorted(sets.items(), key=lambda item: item[1].astype(">u8").tobytes())
    path, overlap, dead = np.zeros(0, np.uint64), np.zeros(1, np.int64), None
    shortest = -(-percent * n // 100)
    for key, leaf in leaves:
        m = min(len(path), len(leaf))
        differ = np.flatnonzero(path[:m] != leaf[:m])
        shared = int(differ[0]) if len(differ) else m
        if dead is not None and shared >= dead:
            continue
        dead, depth = None, min(shared, len(overlap) - 1)
        parts = [overlap[:depth + 1]]
        hits = int(overlap[depth])
        while depth < len(leaf):
            tokens = leaf[depth:depth + BLOCK]
            at = np.searchsorted(probe, tokens)
            counts = hits + np.cumsum(probe[np.minimum(at, n - 1)] == tokens)
            parts.append(counts)
            depth, hits = depth + len(tokens), int(counts[-1])
            left = n - int(np.searchsorted(probe, tokens[-1], "right"))
            if hits + left < required_overlap(n, max(depth, shortest), percent):
                dead = depth
                break
        path, overlap = leaf, np.concatenate(parts)
        if dead is None and hits * (100 + percent) >= percent * (n + len(leaf)):
            yield key


def crowd_links(probes: dict[int, np.ndarray], leaves: dict[int, np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between two groups of ordered sets, as many as it takes to connect what they connect.

    ``overlap`` counts for every probe the tokens it has of the path walked so far.  From one leaf to the
    next only the part that isn't shared is taken back and walked anew.  No set below a path can link
    to a probe that lacks more of its tokens than (100 - percent) / percent of the probe's size.
    """
    keys = np.array(list(probes))
    sizes = np.array([len(s) for s in probes.values()])
    tokens = np.concatenate(list(probes.values()))
    order = np.argsort(tokens, kind="stable")
    row, different = np.repeat(np.arange(len(keys)), sizes)[order], np.unique(tokens)
    holders = dict(zip(different.tolist(), np.split(row, np.searchsorted(tokens[order], different[1:]))))
    nobody = np.zeros(0, np.int64)
    part = {key: i for i, key in enumerate(dict.fromkeys([*probes, *leaves]))}
    parts = np.arange(len(part))
    at = np.array([part[k] for k in probes])
    may_lack = sizes * (100 - percent) // percent
    overlap, path, dead = np.zeros(len(keys), np.int64), [], None
    for key, leaf in sorted(((k, s.tolist()) for k, s in leaves.items()), key=lambda item: item[1]):
        shared = next((i for i, (x, y) in enumerate(zip(path, leaf)) if x != y), min(len(path), len(leaf)))
        if dead is not None and shared >= dead:
            continue
        for token in path[shared:]:
            overlap[holders.get(token, nobody)] -= 1
        path, dead = path[:shared], None
        for token in leaf[shared:]:
            overlap[holders.get(token, nobody)] += 1
            path.append(token)
            if len(path) % BLOCK == 0 and (len(path) - overlap > may_lack).all():
                dead = len(path)
                break
        if dead is None:
            linked = np.flatnonzero(overlap * (100 + percent) >= percent * (sizes + len(leaf)))
            own = parts[part[key]]
            others, where = np.unique(parts[at[linked]], return_index=True)
            for other, probe in zip(others.tolist(), keys[linked[where]].tolist()):
                if other != own:
                    parts[parts == other] = own
                    yield min(key, probe), max(key, probe)


def wanted_sets(size: int, frequent, wanted) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function: the ordered sets of the documents whose id has its cell in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has_cell(wanted.value, batch.column("cell").to_numpy())))
            for part in slices([batch], "text"):
                sets = list(shingle_sets(part.column("text"), size))
                yield pa.record_batch([pa.array(set_keys(sets)),
                                       binaries([ordered_set(s, frequent.value) for s in sets])], ["node", "tokens"])

    return run


def sets_of(docs: DataFrame, nodes: DataFrame, keys: DataFrame, size: int, frequent) -> DataFrame:
    """(node, tokens) for the nodes whose key is in ``keys``, and a few others."""
    wanted = docs.sparkSession.sparkContext.broadcast(cell_bitmap(nodes.join(keys.distinct(), "key").select(id_cell(F.col("id")))))
    return docs.select(id_cell(F.col("id")).alias("cell"), "text").mapInArrow(
        wanted_sets(size, frequent, wanted), "node long, tokens binary")


def _links(found: Iterable[tuple[int, int]]) -> pa.Table:
    found = list(found)
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _by_key(table: pa.Table, *key: str) -> dict[tuple, dict[int, np.ndarray]]:
    held: dict[tuple, dict[int, np.ndarray]] = defaultdict(dict)
    for *k, node, tokens in zip(*(table.column(c).to_pylist() for c in (*key, "node", "tokens"))):
        held[tuple(k)][node] = np.frombuffer(tokens, np.uint64)
    return held


def linked_crowds(crowds: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the members of each crowd (key, crowd) as all their links do.

    A large crowd is cut into shares; every two shares meet in a task of their own.
    """
    shares = crowds.groupBy("crowd").agg(F.ceil(F.count("*") / CROWD_ROWS).alias("shares"))
    share = F.pmod(F.hash("key"), F.col("shares"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    dealt = (crowds.join(shares, "crowd").select("crowd", F.col("key").alias("node"), share.alias("share"), other.alias("other"))
             .select("crowd", "node", "share", F.least("share", "other").alias("low"), F.greatest("share", "other").alias("high")))

    def join(table: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        groups = _by_key(table, "crowd", "low", "high", "share")
        for (crowd, low, high, own), held in groups.items():
            if own == high and (crowd, low, high, low) in groups:
                found += crowd_links(held, groups[crowd, low, high, low], percent)
        return _links(found)

    return (dealt.join(sets, "node").withColumn("task", F.pmod(F.xxhash64("crowd", "low", "high"), F.lit(1 << 12)))
            .groupBy("task").applyInArrow(join, "a long, b long"))


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough, by prefix trees of the partners of each a."""
    groups = max(1, pairs.count() // 512)
    # a node with many partners has them dealt over several trees
    trees = pairs.groupBy("a").agg(F.ceil(F.count("*") / 256).alias("trees"))
    dealt = pairs.join(trees, "a").select("a", F.pmod(F.hash("b"), F.col("trees")).alias("tree"), "b")
    asked = dealt.select("a", "tree", F.col("b").alias("node")).unionByName(
        dealt.select("a", "tree", F.col("a").alias("node")).distinct())

    def links(table: pa.Table) -> pa.Table:
        return _links((a, b) for (a, _), held in _by_key(table, "a", "tree").items() if a in held
                      for b in tree_links(held.pop(a), held, percent))

    return (asked.join(sets, "node").withColumn("dealt", F.pmod(F.hash("a", "tree"), F.lit(groups)))
            .groupBy("dealt").applyInArrow(links, "a long, b long"))


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: its id, ``n_shingles`` (size of its set) and ``component_id``.

    component_id is the smallest id that links reach from the document, its own included.  A text of
    fewer words than a shingle counts as one shingle; a null, empty or blank text has an empty set
    and stands alone.  Repeated rows are returned as often as they come; a row without an id takes part
    and gets the component of its text.  Other columns are not read.
    """
    spark = documents.sparkSession
    docs = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"),
                            F.col(text_column).alias("text"))
    cells = (docs.select("text").mapInArrow(repeated_shingles(shingle_words), "cell long, texts long")
             .groupBy("cell").agg(F.sum("texts").alias("texts")).where(F.col("texts") >= FREQUENT).select("cell"))
    frequent = spark.sparkContext.broadcast(cell_bitmap(cells))
    signed = stored(docs.mapInArrow(
        signatures(shingle_words, percent, frequent),
        "id long, n long, key long, prefix binary, " + ", ".join(f"{c} long" for c in _BAND_COLUMNS)), "ngram-sets")
    nodes = stored(signed.where("n > 0").groupBy("key", "n").agg(
        F.min("id").alias("id"), *(F.min(c).alias(c) for c in _BAND_COLUMNS)), "ngram-nodes")

    bands = nodes.select("key", F.posexplode(F.array(*_BAND_COLUMNS)).alias("band", "value"))
    heads = bands.groupBy("band", "value").agg(F.min("key").alias("crowd"), F.count("*").alias("held")).where(F.col("held") >= CROWD)
    near = stored(bands.join(heads, ["band", "value"]).groupBy("key", "crowd").count().where("count > 1")
                  .groupBy("key").agg(F.min("crowd").alias("crowd")), "ngram-heads")
    above = near.select(F.col("key").alias("crowd"), F.col("crowd").alias("next"))
    crowds = stored(near.join(above, "crowd", "left").select("key", F.coalesce("next", "crowd").alias("crowd")), "ngram-crowds")
    tied = stored(linked_crowds(crowds, sets_of(docs, nodes, crowds.select("key"), shingle_words, frequent), percent), "ngram-ties")

    buckets = max(16, nodes.count() // 4000)
    prefixes = (signed.select("id", "key", "prefix").join(nodes.select("id", "key", "n"), ["id", "key"])
                .join(crowds, "key", "left").select("key", F.coalesce("crowd", "key").alias("kin"), "n", "prefix"))
    pairs = stored(prefixes.mapInArrow(
        deal_prefixes(buckets), "bucket long, tokens binary, nodes binary, kin binary, sizes binary, places binary")
        .groupBy("bucket").applyInArrow(candidate_pairs(percent), "a long, b long, shared long, lacking long")
        .groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("lacking").alias("lacking"))
        .where("shared >= lacking").select("a", "b"), "ngram-pairs")
    ends = pairs.select(F.explode(F.array("a", "b")).alias("key"))
    links = tied.unionByName(verified(pairs, sets_of(docs, nodes, ends, shingle_words, frequent), percent))

    components = connected_components(links).withColumnRenamed("node", "key")
    member = nodes.select("key", "n", "id").join(components, "key", "left").select(
        "key", "n", "id", F.coalesce("component", "key").alias("component"))
    smallest = member.groupBy("component").agg(F.min("id").alias("component_id"))
    found = member.join(smallest, "component").select("key", "n", "component_id")
    return (signed.select("id", "n", "key").join(found, ["key", "n"], "left")
            .select(F.nullif("id", F.lit(NO_ID)).alias(id_column), F.col("n").alias("n_shingles"),
                    F.nullif(F.coalesce("component_id", "id"), F.lit(NO_ID)).alias("component_id")))


def one_per_group(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay when one of each near-duplicate group does: the one with the smallest id.

    Documents without words, and those without an id, link with nothing here and stay.  Rows that
    repeat the id that stays are all kept.
    """
    groups = near_duplicate_groups(documents, id_column, text_column)
    gone = groups.where(F.col("component_id") < F.col(id_column)).select(id_column).distinct()
    return documents.join(gone, id_column, "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by whole texts."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
