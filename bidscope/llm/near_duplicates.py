"""Near-duplicate documents by a chosen-path similarity join.

Every document is a set of shingles with a sketch of minwise tokens. Each of several
independent trees starts with all sketches in one node; a node picks one or two of the
sketch positions, and documents move on to the child nodes of their tokens there, so
similar documents tend to stay together. Nodes that are small enough are compared
exhaustively on the sketches, larger ones branch again. Documents that look alike in a
node are then compared on their full shingle sets, and only confirmed links count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.llm.text import lower_words, mix, runs, shingle_hashes, slices, utf8_texts, word_hashes
from bidscope.operators.identity import connected_components
from bidscope.sources.tables import stored

# Two sets are linked when 100 * |intersection| >= LINK_PERCENT * |union|.
LINK_PERCENT = 75

SKETCH_SIZE = 64

# A pair at the link threshold agrees on 48 of 64 positions with a deviation of 3.5;
# nearly four deviations below that, a pair still gets its exact comparison.
SKETCH_AGREEMENT = 35

# Ten trees with one or two branches a node keep a pair at the threshold together in
# some small node with a probability above 0.999 after three levels of branching.
TREES = 10

NODE_LIMIT = 1000
MAX_DEPTH = 5

_rng = np.random.default_rng(20240607)
_MULTIPLIERS = _rng.integers(0, 2**63, SKETCH_SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ROOTS = _rng.integers(0, 2**63, TREES, dtype=np.uint64)


def shingle_set(text: bytes) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(lower_words(text))))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The smallest token under each of the sketch's hash functions."""
    smallest = np.full(SKETCH_SIZE, 2**32 - 1, np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(shingles), 4096):
            hashed = (shingles[start : start + 4096, None] * _MULTIPLIERS) >> np.uint64(32)
            np.minimum(smallest, hashed.min(axis=0), out=smallest)
    return smallest.astype(np.uint32)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, digests, sketches = [], [], []
        for text in utf8_texts(batch.column("text")):
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            sketches.append(sketch(shingles).tobytes() if len(shingles) else None)
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "sketch"],
        )


def _sketch_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, SKETCH_SIZE)


def _children(parents: np.ndarray, sketches: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, child nodes): one branch for every row, a second in half of the nodes."""
    found = []
    rows = np.arange(len(parents))
    for turn in (1, 2):
        choice = mix(parents, np.uint64(turn))
        if turn == 2:
            rows = np.flatnonzero((choice >> np.uint64(40)) & np.uint64(1))
        position = (choice[rows] % np.uint64(SKETCH_SIZE)).astype(np.int64)
        token = sketches[rows, position].astype(np.uint64)
        found.append((rows, mix(mix(parents[rows], position.astype(np.uint64)), token)))
    return found


def _node_batch(docs: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(docs), pa.array(nodes.view(np.int64))], ["rep", "node"])


def _first_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, sketches = batch.column("rep").to_numpy(), _sketch_matrix(batch.column("sketch"))
        for root in _ROOTS:
            for rows, nodes in _children(np.full(len(docs), root), sketches):
                yield _node_batch(docs[rows], nodes)


def _next_branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs, sketches = batch.column("rep").to_numpy(), _sketch_matrix(batch.column("sketch"))
        parents = batch.column("node").to_numpy().view(np.uint64)
        for rows, nodes in _children(parents, sketches):
            yield _node_batch(docs[rows], nodes)


def _groups_of(alike: np.ndarray) -> list[np.ndarray]:
    """Connected groups of two and more rows of a symmetric boolean matrix."""
    groups, left = [], alike.sum(axis=1) > 1
    while left.any():
        members = np.zeros(len(alike), bool)
        reached = np.zeros(len(alike), bool)
        reached[np.argmax(left)] = True
        while reached.any():
            members |= reached
            reached = alike[reached].any(axis=0) & ~members
        groups.append(np.flatnonzero(members))
        left &= ~members
    return groups


def _compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents in each node that may be linked; the same group found in
    several trees gets the same number."""
    groups: list[int] = []
    members: list[np.ndarray] = []
    held = 0
    for node in runs(batches, "node"):
        docs, first = np.unique(node.column("rep").to_numpy(), return_index=True)
        if len(docs) < 2:
            continue
        sketches = _sketch_matrix(node.column("sketch"))[first]
        sizes = node.column("n_shingles").to_numpy()[first]
        agreement = np.zeros((len(docs), len(docs)), np.uint8)
        for tokens in sketches.T:
            agreement += tokens[:, None] == tokens[None, :]
        alike = agreement >= SKETCH_AGREEMENT
        alike &= 100 * np.minimum.outer(sizes, sizes) >= LINK_PERCENT * np.maximum.outer(sizes, sizes)
        for rows in _groups_of(alike):
            groups.append(xxhash.xxh3_64_intdigest(docs[rows].tobytes()))
            members.append(docs[rows])
            held += len(rows)
        if held > 50_000:
            yield _group_batch(groups, members)
            groups, members, held = [], [], 0
    if members:
        yield _group_batch(groups, members)


def _group_batch(groups: list[int], members: list[np.ndarray]) -> pa.RecordBatch:
    numbers = np.repeat(np.array(groups, np.uint64).view(np.int64), [len(docs) for docs in members])
    return pa.record_batch([pa.array(numbers), pa.array(np.concatenate(members))], ["group", "rep"])


def _send_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        groups, docs, sets = [], [], []
        for doc, text, own in zip(
            batch.column("doc_id").to_pylist(), utf8_texts(batch.column("text")), batch.column("groups").to_pylist(), strict=True
        ):
            shingles = shingle_set(text).tobytes()
            groups += own
            docs += [doc] * len(own)
            sets += [shingles] * len(own)
        yield pa.record_batch(
            [pa.array(groups, pa.int64()), pa.array(docs, pa.int64()), pa.array(sets, pa.binary())], ["group", "rep", "shingles"]
        )


def link_sets(sets: list[np.ndarray]) -> np.ndarray:
    """A label for each set; sets connected by links share it.

    A set is compared with all others at once. Sets of the largest component found so
    far need no comparison of their own: a link from there to another component shows
    when the other side is compared.
    """
    lengths = np.array([len(shingles) for shingles in sets])
    labels = np.arange(len(sets))
    values, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    waiting = np.ones(len(sets), bool)
    while True:
        largest = np.argmax(np.bincount(labels))
        todo = np.flatnonzero(waiting & (labels != largest))
        if len(todo) == 0:
            return labels
        row = todo[0]
        waiting[row] = False
        marked = np.zeros(len(values), np.int64)
        marked[codes[starts[row] : starts[row] + lengths[row]]] = 1
        common = np.add.reduceat(marked[codes], starts)
        linked = 100 * common >= LINK_PERCENT * (lengths + lengths[row] - common)
        joined = np.unique(labels[linked])
        labels[np.isin(labels, joined)] = joined[0]


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between each document and the first one of its confirmed component."""
    for group in runs(batches, "group"):
        docs = group.column("rep").to_numpy()
        labels = link_sets([np.frombuffer(shingles, np.uint64) for shingles in group.column("shingles").to_pylist()])
        first = np.full(len(docs), np.iinfo(np.int64).max)
        np.minimum.at(first, labels, docs)
        far = first[labels] != docs
        if far.any():
            yield pa.record_batch([pa.array(first[labels][far]), pa.array(docs[far])], ["src", "dst"])


def _small_nodes(reps: DataFrame) -> DataFrame:
    """(node, rep) of all nodes that are small enough to be compared."""
    sketches = reps.select("rep", "sketch")
    frontier = sketches.mapInArrow(_first_branches, "rep long, node long")
    small = []
    for depth in range(MAX_DEPTH):
        frontier = stored(frontier, "tree-level")
        sizes = stored(frontier.groupBy("node").agg(F.count("*").alias("members")).where("members > 1"), "node-sizes")
        sized = frontier.join(sizes, "node")
        small.append(sized.where(F.col("members") <= NODE_LIMIT).select("node", "rep"))
        large = sized.where(F.col("members") > NODE_LIMIT)
        if sizes.where(F.col("members") > NODE_LIMIT).isEmpty():
            break
        if depth == MAX_DEPTH - 1:
            small.append(_paired_parts(large))
        else:
            frontier = large.select("rep", "node").join(sketches, "rep").mapInArrow(_next_branches, "rep long, node long")
    nodes = small[0]
    for more in small[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def _paired_parts(large: DataFrame) -> DataFrame:
    """Nodes that no branching makes small, as one node for each pair of their parts, so
    that any two of their documents still meet."""
    parts = F.ceil(F.col("members") * 2 / NODE_LIMIT)
    return (
        large.withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .select(F.xxhash64("node", F.least("part", "other"), F.greatest("part", "other")).alias("node"), "rep")
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Texts are linked when their sets of five-word shingles have a Jaccard similarity of
    0.75 or more. ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks the document that bears it. A null or blank text has no shingles and
    no links; a text of fewer than five words is one shingle. Rows that share a
    ``doc_id`` count as one document; a row without one has a null component and is
    kept. Only ``doc_id`` and ``text`` are read.
    """
    signed = stored(
        documents.select("doc_id", "text").mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, sketch binary"),
        "signatures",
    )
    reps = stored(
        signed.where("doc_id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )
    groups = (
        _small_nodes(reps)
        .join(reps.select("rep", "n_shingles", "sketch"), "rep")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(_compare_sketches, "group long, rep long")
    )
    # A document is in at most a few groups for each tree.
    homes = groups.groupBy(F.col("rep").alias("doc_id")).agg(F.collect_set("group").alias("groups"))
    links = (
        documents.select("doc_id", "text")
        .join(homes, "doc_id")
        .mapInArrow(_send_sets, "group long, rep long, shingles binary")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_compare_sets, "src long, dst long")
    )
    links = stored(links, "links")
    linked = links.select(F.col("src").alias("id")).union(links.select("dst"))
    components = connected_components(links, linked).select(F.col("id").alias("rep"), "component")
    classes = stored(
        reps.select("digest", "rep").join(components, "rep", "left").select("digest", F.coalesce("component", "rep").alias("class")),
        "classes",
    )
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("class", "doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
