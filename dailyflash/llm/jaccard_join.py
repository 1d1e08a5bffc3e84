"""Link documents whose word-shingle sets are alike, by joining parity sketches.

The shingles of a document are XOR-ed into a sketch of several parts. Two sets that
differ in k shingles differ in at most k parts, so of k + 1 parts at least one is
equal. How many parts are needed follows from the largest sets of a size band and
the similarity asked for. Documents that share a part are candidates. They are
sifted by the Hamming distance of one-bit-per-shingle parity sketches, which never
exceeds the number of shingles in which two sets differ. What the remaining pairs
connect forms a cluster, and within it the sets are compared exactly.

Equal sets are one node of the graph, and links that join what is joined already
are neither looked for nor listed, so large groups of copies cost no list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .words import broadcast_if_few, first_bits, has_first_bits, mix, shingle_sets, slices, stored

# Sizes of neighbouring bands grow by this factor.
BAND = 1.5
SKETCH_BITS = 1024
# A task compares at most about this many shingles and documents with each other; larger clusters are cut into blocks.
BLOCK_SHINGLES, BLOCK_DOCUMENTS = 2_000_000, 4000
# Shingles that at least COMMON_TEXTS of about SAMPLE_TEXTS texts share are common. They only decide which parts are listed.
SAMPLE_TEXTS, COMMON_TEXTS, COMMON_BITS = 8000, 3, 24
# A filter for parts has 128 bits or more for each of them, and at most 32 MB.
LEAST_FILTER_BITS, MOST_FILTER_BITS = 16, 28


@dataclass(frozen=True)
class Likeness:
    """Sets of ``width``-word shingles link when percent * union <= 100 * intersection."""

    width: int = 5
    percent: int = 80

    def most_apart(self, sizes):
        """Most shingles in which two linked sets of this total size differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)


def part_signatures(shingles: np.ndarray, at: np.ndarray, likeness: Likeness, common: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sketch parts under which each set can meet a set like it, and the text each belongs to.

    Parts without any but common shingles would be shared by many. A few parts more
    than needed make up for them; a set with more such parts lists them too. If all
    equal parts of two linked sets are of that kind, both sets have so many that they
    list them, so no link is lost, whatever counts as common.
    """
    rare = np.ones(len(shingles), bool) if common is None else ~has_first_bits(mix(shingles, 6), common, COMMON_BITS)
    sizes = np.diff(at)
    tops = [1]
    while tops[-1] < 3 * sizes.max(initial=1):
        tops.append(int(tops[-1] * BAND) + 1)
    tops = np.array(tops)
    found, owners = [], []
    own = np.searchsorted(tops, sizes)
    # A set near the top of its band can also be like larger ones in the next band.
    reaches = 100 * sizes >= likeness.percent * (tops[own] + 1)
    for band, taken in ((own, sizes > 0), (own + 1, (sizes > 0) & reaches)):
        apart = likeness.most_apart(2 * tops[band])
        slack = 1 + (apart + 1) // 8
        parts = np.where(taken & (apart > 0), apart + 1 + slack, 0)
        base = np.r_[0, np.cumsum(parts)]
        owner = np.repeat(np.arange(len(sizes)), np.where(parts > 0, sizes, 0))
        if not len(owner):
            continue
        taken = np.repeat(parts > 0, sizes)
        own_shingles = shingles[taken]
        # Shingles are sorted by hash, and so by part.
        slot = base[owner] + ((own_shingles >> np.uint64(16)) * parts[owner].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
        sketch, held = np.zeros(base[-1], np.uint64), np.zeros(base[-1], np.int64)
        sketch[slot[starts]] = np.bitwise_xor.reduceat(mix(own_shingles, 1), starts)
        held[slot[starts]] = np.add.reduceat(rare[taken].astype(np.int64), starts)
        owner = np.repeat(np.arange(len(sizes)), parts)
        poor = np.bincount(owner, held == 0, minlength=len(sizes))
        listed = (held > 0) | (poor > slack)[owner]
        place = (band[owner].astype(np.uint64) << np.uint64(32)) + (np.arange(base[-1]) - base[owner]).astype(np.uint64)
        found.append(mix(sketch ^ mix(place, 2))[listed])
        owners.append(owner[listed])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], owners[order]


def common_shingles(docs: DataFrame, likeness: Likeness) -> np.ndarray:
    """A filter for the shingles that many of a bounded sample of texts share; equal texts count once."""
    total = max(1, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < min(1 << 30, (SAMPLE_TEXTS << 30) // total)).select(F.col("text").cast("string")).distinct()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(0)):
                shingles, _ = shingle_sets(batch.column(0).slice(first, last - first), likeness.width)
                yield pa.RecordBatch.from_arrays([pa.array(mix(shingles, 6).view(np.int64))], ["shingle"])

    return first_bits(sample.mapInArrow(cut, "shingle long").groupBy("shingle").count().where(F.col("count") >= COMMON_TEXTS), "shingle", COMMON_BITS)


def marked_sets(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """Size, 128-bit digest, parity sketch and part signatures of the shingle set of every document."""
    common = common_shingles(docs, likeness)
    names = ["doc_id", "n_shingles", "set_a", "set_b", "sketch", "parts"]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                shingles, at = shingle_sets(batch.column(1).slice(first, last - first), likeness.width)
                digests = []
                for seed in (3, 4):
                    sums = np.r_[np.uint64(0), np.cumsum(mix(shingles, seed))]
                    digests.append(pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64)))
                sketches = pa.array([row.tobytes() for row in parity_sketches(shingles, at)], pa.binary())
                signatures, owners = part_signatures(shingles, at, likeness, common)
                parts = pa.ListArray.from_arrays(np.searchsorted(owners, np.arange(len(at))).astype(np.int32), signatures.view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(np.diff(at)), *digests, sketches, parts], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(mark, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary, parts array<long>")


def parity_sketches(shingles: np.ndarray, at: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """A row of bits for each set, in which every shingle flips one."""
    sketches, place = np.zeros((len(at) - 1) * (bits // 64), np.uint64), mix(shingles, 5) % np.uint64(bits)
    word = np.repeat(np.arange(len(at) - 1), np.diff(at)) * (bits // 64) + (place >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(sketches, word, np.uint64(1) << (place & np.uint64(63)))
    return sketches.reshape(len(at) - 1, bits // 64)


def possible_links(nodes: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, likeness: Likeness) -> list[tuple[int, int]]:
    """Pairs whose sketches allow a link, as few as connect all that any such pairs connect."""
    group, links = np.arange(len(nodes)), []
    for i in range(len(nodes) - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in others[distance <= likeness.most_apart(sizes[others] + sizes[i])]:
            if group[j] != group[i]:
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def parts_listed(nodes: DataFrame, shared: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every node with each of its parts that may be among the stored ``shared`` ones."""
    bits = min(MOST_FILTER_BITS, max(LEAST_FILTER_BITS, shared.count().bit_length() + 7))
    known = first_bits(shared, "part", bits)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(columns))
            owners, values = np.repeat(np.arange(len(batch)), lists.value_lengths().fill_null(0).to_numpy()), lists.flatten().to_numpy().view(np.uint64)
            keep = np.flatnonzero(has_first_bits(values, known, bits))
            for first in range(0, len(keep), 50_000):
                own = keep[first:first + 50_000]
                taken = [batch.column(k).take(pa.array(owners[own])) for k in range(len(columns))]
                yield pa.RecordBatch.from_arrays([*taken, pa.array(values[own].view(np.int64))], [*columns, "part"])

    rows = nodes.select(*columns, "parts")
    return rows.mapInArrow(sift, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes[:-1]) + ", part long")


def telling_parts(nodes: DataFrame) -> DataFrame:
    """Parts that several nodes share, and how ``many`` do: one part for each group of nodes that share any.

    Two texts that are alike share most of their parts, and comparing them once is enough.
    """
    parts = nodes.select(F.explode("parts").alias("part")).groupBy("part").agg(F.count("*").alias("many"))
    listed = parts_listed(nodes, stored(parts.where("many > 1"), "shared-parts"), "node")
    half = [F.sum(bits).alias(name) for name, bits in (("low", F.xxhash64("node").bitwiseAND(0xFFFFFFFF)), ("high", F.shiftrightunsigned(F.xxhash64("node"), 32)))]
    shared = listed.groupBy("part").agg(F.count("*").alias("many"), F.min("node").alias("least"), *half).where("many > 1")
    return stored(shared.groupBy("many", "least", "low", "high").agg(F.min("part").alias("part")).select("part", "many"), "telling-parts")


def candidate_links(nodes: DataFrame, likeness: Likeness) -> DataFrame:
    """Possible links (a, b) among ``nodes`` (node, n_shingles, sketch, parts) that share a part."""
    shared = telling_parts(nodes)

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        part, node, size = (rows[name].to_numpy() for name in ("part", "node", "n_shingles"))
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
        cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(rows)]
        # Most parts are shared by two documents, which are compared all at once.
        two = cuts[:-1][np.diff(cuts) == 2]
        distance = np.bitwise_count(sketches[two] ^ sketches[two + 1]).sum(axis=1, dtype=np.int64)
        two = two[distance <= likeness.most_apart(size[two] + size[two + 1])]
        found = set(zip(node[two].tolist(), node[two + 1].tolist()))
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 2:
                found.update(possible_links(node[a:b], size[a:b], sketches[a:b], likeness))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sifted = parts_listed(nodes, shared, "node", "n_shingles", "sketch")
    large = stored(shared.where(F.col("many") > BLOCK_DOCUMENTS).select("part", F.ceil(F.col("many") / BLOCK_DOCUMENTS).cast("int").alias("blocks")), "large-parts")
    tasks = int(shared.agg(F.sum(F.when(F.col("many") <= BLOCK_DOCUMENTS, F.col("many")))).first()[0] or 0) // 20_000 + 1
    sized = sifted.join(large, "part", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    return dealt(sized, "part", tasks).groupBy("task", "block", "other").applyInArrow(link, "a long, b long")


def dealt(rows: DataFrame, key: str, tasks: int) -> DataFrame:
    """``rows`` with the task that compares them: groups of one block share ``tasks`` tasks, and each pair of blocks of a larger group has its own."""
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    small = F.col("blocks") == 1
    return rows.select(
        *[c for c in rows.columns if c not in ("own", "meets", "blocks")],
        F.when(small, F.pmod(F.xxhash64(key), F.lit(tasks))).otherwise(F.col(key)).alias("task"),
        F.least("own", "meets").alias("block"), F.when(small, -1).otherwise(F.greatest("own", "meets")).alias("other"),
    )


def spanning_links(shingles: np.ndarray, at: np.ndarray, likeness: Likeness) -> list[tuple[int, int]]:
    """Links between the sets of one cluster that connect all sets which any links connect."""
    sizes = np.diff(at)
    # Two bits for each shingle of the largest set keep the sketches of unlike sets well apart.
    sketches = parity_sketches(shingles, at, min(1 << 16, max(SKETCH_BITS, 2 << int(sizes.max()).bit_length())))
    _, terms = np.unique(shingles, return_inverse=True)
    here = np.zeros(terms.max(initial=0) + 1, bool)
    group, links = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        distance = np.bitwise_count(sketches[others] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        others = others[distance <= likeness.most_apart(sizes[others] + sizes[i])]
        if not len(others):
            continue
        own = terms[at[i]:at[i + 1]]
        here[own] = True
        many = sizes[others]
        ends = np.cumsum(many)
        taken = np.arange(ends[-1]) + np.repeat(at[others] - (ends - many), many)
        shared = np.add.reduceat(here[terms[taken]].astype(np.int64), ends - many)
        here[own] = False
        for j in others[100 * shared >= likeness.percent * (many + sizes[i] - shared)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def linked_nodes(texts: DataFrame, likeness: Likeness) -> DataFrame:
    """Links (a, b) within the clusters of ``texts`` (task, cluster, node, text)."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("cluster").combine_chunks()
        nodes, found = rows["node"].to_numpy(), []
        text = rows["text"].combine_chunks() if rows["text"].num_chunks != 1 else rows["text"].chunk(0)
        cuts = np.flatnonzero(np.diff(rows["cluster"].to_numpy())) + 1
        for first, last in zip([0, *cuts], [*cuts, len(rows)]):
            sets = [shingle_sets(text.slice(first + i, j - i), likeness.width) for i, j in slices(text.slice(first, last - first))]
            sizes = np.concatenate([np.diff(at) for _, at in sets])
            links = spanning_links(np.concatenate([s for s, _ in sets]), np.r_[0, np.cumsum(sizes)], likeness)
            found += [(nodes[first + i], nodes[first + j]) for i, j in links]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return texts.groupBy("task", "block", "other").applyInArrow(link, "a long, b long")


def jaccard_groups(docs: DataFrame, likeness: Likeness = Likeness()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's
    own included. Takes columns ``doc_id`` and ``text``; others are ignored. A null
    text, or one without words, has no shingles and no links. Rows that repeat an id
    are one document. A row without an id only joins the component of equal sets;
    without such, its component is null. Without rows the result is empty.
    """
    sets = stored(marked_sets(docs, likeness), "shingle-sets")
    key = ["set_a", "set_b"]
    classes = stored(sets.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("node")), "set-classes")
    # Copies are few as a rule, and leaving them out moves no sketches.
    copies = stored(sets.select(*key, "doc_id").join(classes, key).where("doc_id > node").select(*key, "doc_id").distinct(), "copies")
    nodes = sets.where("n_shingles > 0 and doc_id is not null").join(broadcast_if_few(copies), [*key, "doc_id"], "left_anti").withColumnRenamed("doc_id", "node")
    clusters = components(candidate_links(nodes, likeness)).withColumnRenamed("component", "cluster")

    sizes = clusters.join(nodes.select("node", "n_shingles"), "node").groupBy("cluster").agg(F.sum("n_shingles").alias("shingles"), F.count("*").alias("many"))
    blocks = F.greatest(F.ceil(F.col("shingles") / BLOCK_SHINGLES), F.ceil(F.col("many") / BLOCK_DOCUMENTS)).cast("int")
    sizes = stored(sizes.select("cluster", "shingles", blocks.alias("blocks")), "clusters")
    tasks = int(sizes.where("blocks = 1").agg(F.sum("shingles")).first()[0] or 0) // (BLOCK_SHINGLES // 32) + 1
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("string").alias("text"))
    placed = texts.join(broadcast_if_few(clusters), "node").join(broadcast_if_few(sizes.drop("shingles")), "cluster")
    groups = components(linked_nodes(dealt(placed, "cluster", tasks), likeness))
    least = groups.join(groups.groupBy("component").agg(F.min("node").alias("component_id")), "component").select("node", "component_id")
    return (
        sets.drop("parts", "sketch").join(classes, key, "left").withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node")).otherwise(F.col("doc_id")))
        .join(least, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "node").alias("component_id"))
    )


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of the ``documents`` table by three-word shingles at a Jaccard similarity of 0.9."""
    return jaccard_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), Likeness(3, 90))
