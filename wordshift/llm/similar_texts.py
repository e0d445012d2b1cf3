"""Groups of similar texts: an exact Jaccard join of word n-gram sets that depends on their size.

Small sets are enumerated: two similar ones share a subset that lacks at most a few
elements, and each set names all its subsets of those fixed sizes. That is quadratic
or worse in what may lack, so larger sets go through inverted lists instead. ``boundary``
picks the largest size at which subsets cost less than lists.

Lists hold only what can matter. A set that is similar to another lacks few of its
elements, so the two share one of the rarest few of each. A text whose rarest n-grams
occur nowhere else leaves after one count. Very large sets use lists for half of all
n-grams, which still holds several times what may lack.

Equal sets count as one throughout. In each list, the set with the commonest elements is
compared with all others first, which joins most near copies. Only sets of lists that still
belong to several components go on, and only those of different components meet. Short lists
go on pair by pair. Long ones are cut into chunks, and a task compares two chunks by one
product of their set-by-element matrices, so that no pair becomes a row unless it links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from wordshift.llm import exchange, hashing
from wordshift.session import ensure_checkpoint_dir, run_folder

#: From this size, sets use lists for half of all n-grams.
LARGE = 220
#: Sets of longer lists that are left after the first comparison meet in chunks, not pair by pair.
SHORT_LIST = 32
#: About how many sets of a long list form a chunk.
CHUNK = 512
#: Elements that two chunks are compared by at once.
WIDTH = 4096
#: Compared texts whose ids and hashes are sent to every task, at most, at 24 bytes each.
SHARED_TEXTS = 2_000_000
#: Links of at most so many bytes together are followed in one task, at 16 bytes for each text that has one.
FOLLOWED_BYTES = 1 << 26
#: Stands for a null id.
_NO_ID = 2**63 - 1
#: Bytes of text that are hashed at once; the arrays made on the way are many times as large.
HASHED_BYTES = 1 << 19
#: Bytes that a task hands over at once.
SENT_BYTES = 1 << 24
#: Elements that a task holds before it sends them; the arrays made on the way take some 200 bytes for each.
HELD = 1 << 18
#: Bytes of text whose elements meet in one task, on average.
TASK_BYTES = 1 << 23

DOCS, LISTED, SLACK, COUNTED, FOUND, PAIRS = range(6)
_DOC = ("<i8", "<i8", "<i8", "<u4")  # document id, document key, set, size
_ENTRY = ("<u8", "<i8")  # n-gram or subset, set
_SLACK = ("<i8", "u1", "<u4", "<u4", "<u4")  # set, whether half of the n-grams, size, elements there, how many of the rarest count
_SEEN = ("<i8", "<u8", "<u4")  # set, n-gram, sets that hold it
#: N-gram or subset, set, its size, how many of its elements no other set holds, and how many sets hold an element on average.
_FOUND = ("<u8", "<i8", "<u4", "<u4", "<u4")
_PAIR = ("<i8", "<i8")
_BLOCKS = {"part": pa.int32(), "kind": pa.int32(), "block": pa.binary()}
_SCHEMA = "part int, kind int, block binary"


def boundary(percent: int) -> int:
    """Largest size of enumerated sets: naming all subsets costs no more than sending and returning each element."""
    size = 1
    while comb(size + 1, (100 - percent) * (size + 1) // 100) <= 2 * (size + 1):
        size += 1
    return size


def _may_be_similar(size, alone, other_size, other_alone, percent: int, least=np.minimum):
    """Whether two sets can be similar, given how many elements of each no other set holds."""
    common = least(size - alone, other_size - other_alone)
    return 100 * common >= percent * (size + other_size - common)


def _subsets(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all subsets that may be shared with a similar set, and the number of the set."""
    names, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        table = hashes[starts[own][:, None] + np.arange(size)]
        for lacks in range((100 - percent) * int(size) // 100 + 1):
            chosen = np.array(list(combinations(range(size), int(size) - lacks)))
            sums = hashing.mix(table[:, chosen].sum(2, dtype=np.uint64))
            names.append(sums.ravel())
            owners.append(np.repeat(own, len(chosen)))
    return np.concatenate(names), np.concatenate(owners)


def sets(block: hashing.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text, and the bounds of each text's hashes."""
    hashes, bounds = hashing.shingles(hashing.words(block), words)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def _names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set; 0 for the empty one."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashing.mix(hashes ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)))
    sizes = np.diff(bounds)
    return np.where(sizes > 0, hashing.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)), np.uint64(0)).view(np.int64)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin in sorted columns, and their end."""
    n = len(columns[0])
    new = np.ones(n + 1, bool)
    if n:
        new[1:-1] = reduce(np.logical_or, (c[1:] != c[:-1] for c in columns))
    else:
        new[:] = False
        return np.zeros(1, np.int64)
    return np.flatnonzero(new)


def _target(values: np.ndarray, parts: int) -> np.ndarray:
    return (hashing.mix(values.view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def _sent(kind: int, targets: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, int, bytes]]:
    for part, block in exchange.cut(targets, columns):
        yield part, kind, block


def _spread(ids: np.ndarray, keys: np.ndarray, hashes: np.ndarray, bounds: np.ndarray, percent: int, parts: int) -> Iterator[tuple[int, int, bytes]]:
    """Everything that a task sends for its texts; equal sets of the task are sent once."""
    names, sizes = _names(hashes, bounds), np.diff(bounds)
    yield from _sent(DOCS, _target(names ^ keys, parts), [ids, keys, names, sizes.astype(np.uint32)])
    once = np.unique(names, return_index=True)[1]
    once = once[sizes[once] > 0]
    names, starts, sizes = names[once], bounds[:-1][once], sizes[once]
    most = boundary(percent)
    small = np.flatnonzero(sizes <= most)
    subsets, owner = _subsets(hashes, starts[small], sizes[small], percent)
    yield from _sent(FOUND, _target(subsets, parts), [subsets, names[small][owner], sizes[small][owner].astype(np.uint32), *np.zeros((2, len(owner)), np.uint32)])
    # two similar sets are on one side of each limit, or both are in the overlap below it
    for half, own in ((0, np.flatnonzero((100 * sizes >= percent * (most + 1)) & (sizes <= LARGE))), (1, np.flatnonzero(100 * sizes >= percent * (LARGE + 1)))):
        n = sizes[own]
        at = np.repeat(starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        owner = np.repeat(own, n)
        grams = hashes[at]
        if half:
            there = grams < np.uint64(1 << 63)
            grams, owner = grams[there], owner[there]
        held = np.bincount(owner, minlength=len(sizes))[own]
        grams = grams & np.uint64(2**64 - 2) | np.uint64(half)
        yield from _sent(LISTED, _target(grams, parts), [grams, names[owner]])
        needed = (100 - percent) * n // 100 + 1
        yield from _sent(SLACK, _target(names[own], parts), [names[own], np.full(len(own), half, np.uint8), n.astype(np.uint32), held.astype(np.uint32), needed.astype(np.uint32)])


def _sorted(blocks: list[bytes], kinds: tuple[str, ...]) -> list[np.ndarray]:
    """Distinct records in order of their columns."""
    columns = exchange.join(blocks, kinds)
    blocks.clear()
    order = np.lexsort(columns[::-1])
    for k, column in enumerate(columns):  # one by one, so that only one column is held twice
        columns[k] = column[order]
    del order, column
    first = _runs(*columns)[:-1]
    return columns if len(first) == len(columns[0]) else [c[first] for c in columns]


def _each(batches: Iterator[pa.RecordBatch], take: tuple[int, ...], blocks: dict[int, list[bytes]]) -> Iterator[tuple[int, int, bytes]]:
    """Keep blocks of some kinds and pass the others on."""
    for batch in batches:
        for part, kind, block in zip(*(x.to_pylist() for x in batch.columns)):
            if kind in take:
                blocks[kind].append(block)
            else:
                yield part, kind, block


def _candidates(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """Blocks of documents with their sets, of pairs to compare, and of long lists."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> Iterator[tuple[int, int, bytes]]:
            held: list[tuple] = []
            count = 0

            def flush() -> Iterator[tuple[int, int, bytes]]:
                if held:
                    ids, keys, hashes, sizes = (np.concatenate(x) for x in zip(*held))
                    yield from _spread(ids, keys, hashes, np.r_[0, np.cumsum(sizes)], percent, parts)

            for batch in batches:
                ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                for block in hashing.blocks(batch.column(2), HASHED_BYTES):
                    hashes, bounds = sets(block, words)
                    own = slice(block.first, block.first + len(bounds) - 1)
                    held.append((ids[own], keys[own], hashes, np.diff(bounds)))
                    count += len(hashes)
                    if count >= HELD:
                        yield from flush()
                        held, count = [], 0
            yield from flush()

        return exchange.rows(send(), _BLOCKS, SENT_BYTES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> Iterator[tuple[int, int, bytes]]:
            blocks: dict[int, list[bytes]] = {LISTED: []}
            yield from _each(batches, (LISTED,), blocks)
            grams, names = _sorted(blocks.pop(LISTED), _ENTRY)
            edges = _runs(grams)
            times = np.repeat(np.diff(edges), np.diff(edges))
            seen = times > 1
            yield from _sent(COUNTED, _target(names[seen], parts), [names[seen], grams[seen], times[seen].astype(np.uint32)])

        return exchange.rows(run(), _BLOCKS, SENT_BYTES)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> Iterator[tuple[int, int, bytes]]:
            blocks: dict[int, list[bytes]] = {COUNTED: [], SLACK: []}
            yield from _each(batches, (COUNTED, SLACK), blocks)
            names, grams, times = exchange.join(blocks.pop(COUNTED), _SEEN)
            half = (grams & np.uint64(1)).astype(np.uint8)
            order = np.lexsort((grams, times, half, names))
            names, grams, half, times = names[order], grams[order], half[order], times[order]
            sets, halves, size, held, needed = _sorted(blocks.pop(SLACK), _SLACK)
            # both are sorted by set and half, and what was counted has a slack
            edges = _runs(names, half)
            if len(names):
                keys = np.rec.fromarrays([sets, halves])
                at = np.searchsorted(keys, np.rec.fromarrays([names[edges[:-1]], half[edges[:-1]]], dtype=keys.dtype))
                shared = np.diff(edges)
                alone = held[at].astype(np.int64) - shared  # these are the rarest
                place = np.arange(len(names)) - np.repeat(edges[:-1], shared)
                chosen = place < np.repeat(needed[at] - alone, shared)
                average = (np.add.reduceat(times.astype(np.int64), edges[:-1]) / held[at]).astype(np.uint32)
                columns = [grams, names, *(np.repeat(c, shared) for c in (size[at], alone.astype(np.uint32), average))]
                yield from _sent(FOUND, _target(grams[chosen], parts), [c[chosen] for c in columns])

        return exchange.rows(run(), _BLOCKS, SENT_BYTES)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> Iterator[tuple[int, int, bytes]]:
            blocks: dict[int, list[bytes]] = {FOUND: []}
            yield from _each(batches, (FOUND,), blocks)
            grams, names, size, alone, average = _sorted(blocks.pop(FOUND), _FOUND)
            edges = _runs(grams)
            sizes = np.diff(edges)
            if not len(sizes):
                return
            # lists of the same sets are one list
            sums = np.add.reduceat(hashing.mix(names.view(np.uint64)), edges[:-1])
            once = np.zeros(len(sizes), bool)
            once[np.unique(sums, return_index=True)[1]] = True
            once &= sizes > 1
            kept = np.repeat(once, sizes)
            sums, sizes = np.repeat(sums, sizes)[kept], sizes[once]
            names, size, alone, average = (c[kept] for c in (names, size, alone, average))
            # the set with the commonest elements is the likeliest centre of a group
            owner = np.repeat(np.arange(len(sizes)), sizes)
            centre = np.repeat(np.lexsort((names, average, owner))[np.cumsum(sizes) - 1], sizes)
            near = _may_be_similar(size.astype(np.int64), alone, size[centre], alone[centre], percent) & (names != names[centre])
            a, b = np.minimum(names, names[centre])[near], np.maximum(names, names[centre])[near]
            order = np.lexsort((b, a))
            first = order[_runs(a[order], b[order])[:-1]]
            yield from _sent(PAIRS, np.zeros(len(first), np.int32), [a[first], b[first]])
            more = np.repeat(sizes > 2, sizes)
            yield from _sent(FOUND, np.zeros(more.sum(), np.int32), [c[more] for c in (sums, names, size, alone, average)])

        return exchange.rows(run(), _BLOCKS, SENT_BYTES)

    found = docs.select("id", "key", "text").mapInArrow(spread, _SCHEMA)
    for step in (count, rarest, pair):
        found = found.repartitionById(parts, F.col("part")).mapInArrow(step, _SCHEMA)
    return found


def _opened(blocks: DataFrame, kind: int, types: tuple[str, ...], names: list[str]) -> DataFrame:
    """Records of one kind as rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0):
                columns = exchange.join([block.as_py()], types)
                yield pa.record_batch([pa.array(c.astype(np.int64) if c.dtype != np.uint64 else c.view(np.int64)) for c in columns], names=names)

    return blocks.where(F.col("kind") == kind).select("block").mapInArrow(run, ", ".join(f"{x} long" for x in names))


def _smallest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every value that the pairs (a, b) hold, and the smallest value that pairs lead to from there."""
    names, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(names))
    while len(apart := np.flatnonzero(label[a] != label[b])):
        a, b = a[apart], b[apart]
        one, two = label[a], label[b]
        np.minimum.at(label, np.maximum(one, two), np.minimum(one, two))
        while (further := label[label] != label).any():
            label[further] = label[label[further]]
    return names, names[label]


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One block of (value, smallest value that its pairs lead to) for all blocks of pairs."""
    columns = _smallest(*exchange.join([block for batch in batches for block in batch.column(0).to_pylist()], _PAIR))
    yield from exchange.rows(((block,) for _, block in exchange.cut(np.zeros(len(columns[0]), np.int32), columns)), {"block": pa.binary()})


def _components(links: DataFrame) -> DataFrame:
    """(name, component) of every end of a link: the smallest name that links lead to.

    Each task first reduces its own links to one for each name. If these are few, one
    task joins them; otherwise names take over smaller ones from each other in rounds.
    """

    def reduce_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _followed(pa.record_batch([[np.concatenate([c.to_numpy() for c in batch.columns]).tobytes()]], names=["block"]) for batch in batches)

    def opened(blocks: DataFrame, names: list[str]) -> DataFrame:
        return _opened(blocks.withColumn("kind", F.lit(PAIRS)), PAIRS, _PAIR, names)

    reduced = links.select("a", "b").mapInArrow(reduce_own, "block binary").checkpoint()
    if (reduced.agg(F.sum(F.octet_length("block"))).first()[0] or 0) <= FOLLOWED_BYTES:
        return opened(reduced.repartition(1).mapInArrow(_followed, "block binary"), ["name", "component"]).checkpoint()
    return _spread_components(opened(reduced, ["a", "b"]))


def _spread_components(links: DataFrame) -> DataFrame:
    """The same, for any number of links."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("name")).agg(F.min("b").alias("component"))
    labels = labels.select("name", F.least("name", "component").alias("component")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("name").alias("b"), "component"), "b").select(F.col("a").alias("name"), "component")
        step = near.unionAll(labels).groupBy("name").agg(F.min("component").alias("component"))
        far = step.select(F.col("name").alias("component"), F.col("component").alias("further"))
        step = step.join(far, "component").select("name", F.col("further").alias("component")).checkpoint()
        if labels.join(step.withColumnRenamed("component", "now"), "name").where("component != now").isEmpty():
            return step
        labels = step


def _compared(pairs: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose sets are similar enough."""
    sided = pairs.join(elements.select(F.col("name").alias("a"), F.col("elements").alias("of_a")), "a")
    sided = sided.join(elements.select(F.col("name").alias("b"), F.col("elements").alias("of_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, two in zip(batch.column(2), batch.column(3)):
                one, two = np.frombuffer(one.as_buffer(), "<u8"), np.frombuffer(two.as_buffer(), "<u8")
                both = np.sort(np.concatenate((one, two)), kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                similar.append(100 * common >= percent * (len(both) - common))
            yield pa.record_batch([c.filter(pa.array(similar, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])

    return sided.select("a", "b", "of_a", "of_b").mapInArrow(run, "a long, b long")


def _mixed(lists: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the lists that hold more than one component, with their component."""
    placed = lists.join(labels, "name", "left").withColumn("component", F.coalesce("component", "name"))
    mixed = placed.groupBy("list").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("length")).where("low != high")
    return placed.join(mixed.select("list", "length"), "list").checkpoint()


def _rest_of_short_lists(placed: DataFrame, percent: int) -> DataFrame:
    """Pairs of each short list that may be similar and belong to different components."""
    short = placed.where(F.col("length") <= SHORT_LIST).drop("length")
    other = short.select("list", *[F.col(c).alias(f"other_{c}") for c in short.columns if c != "list"])
    pairs = short.join(other, "list").where("name < other_name AND component != other_component")
    near = _may_be_similar(F.col("size"), F.col("alone"), F.col("other_size"), F.col("other_alone"), percent, F.least)
    return pairs.where(near).select(F.col("name").alias("a"), F.col("other_name").alias("b")).distinct()


def _links_of_chunks(table: pa.Table, percent: int) -> pa.Table:
    """Similar sets of two components, one of each chunk, or both of the only chunk; reduced to one link for each name."""
    names, component, second = (table.column(c).to_numpy() for c in ("name", "component", "second"))
    held = [np.frombuffer(x.as_buffer(), "<u8") for x in table.column("elements").combine_chunks()]
    sizes = np.array([len(x) for x in held])
    values, codes, times = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(held)), sizes)
    codes, owner = codes[times[codes] > 1], owner[times[codes] > 1]
    codes = np.unique(codes, return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    one = np.flatnonzero(~second)
    two = np.flatnonzero(second) if second.any() else one
    common = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, WIDTH):
        own = slice(*np.searchsorted(codes, (start, start + WIDTH)))
        holds = np.zeros((len(held), WIDTH), np.float32)
        holds[owner[own], codes[own] - start] = 1
        common += holds[one] @ holds[two].T
    similar = 100 * common.astype(np.int64) >= percent * (sizes[one][:, None] + sizes[two] - common.astype(np.int64))
    a, b = np.nonzero(similar & (component[one][:, None] != component[two]))
    return pa.table(dict(zip("ab", _smallest(names[one[a]], names[two[b]]))))


def _compared_in_chunks(placed: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """Links between all sets of each list that belong to different components.

    Chunks follow components, so that few chunks of a list with one large component hold others.
    """
    sizes = placed.groupBy("list", "component").agg(F.count("*").alias("alike"))
    total = placed.groupBy("list").agg(F.count("*").alias("total"))
    share = lambda column, count: F.pmod(F.xxhash64(column), F.ceil(F.col(count) / CHUNK))
    chunk = share("component", "total") * (1 << 32) + share("name", "alike")
    members = placed.join(sizes, ["list", "component"]).join(total, "list").select("list", chunk.alias("chunk"), "name", "component").checkpoint()
    chunks = members.groupBy("list", "chunk").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    other = chunks.select("list", F.col("chunk").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    meet = chunks.join(other, "list").where("chunk <= other AND least(low, other_low) != greatest(high, other_high)")
    sides = F.array_distinct(F.array("chunk", "other"))
    meet = meet.select("list", F.col("chunk").alias("one"), F.col("other").alias("two"), F.explode(sides).alias("chunk"))
    keys = ["list", "one", "two"]
    work = meet.join(members, ["list", "chunk"]).select(*keys, (F.col("chunk") != F.col("one")).alias("second"), "name", "component")
    work = work.repartition(*keys).join(elements, "name")
    return work.groupBy(*keys).applyInArrow(lambda table: _links_of_chunks(table, percent), "a long, b long")


def _parts(texts: DataFrame) -> int:
    """Partitions for the elements of ``texts``: more for more text, so that a task's memory stays the same."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))


def _grouped(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """id, key, size, name of the set and name of the component of every row of ``texts`` (id, key, text)."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    path = run_folder(spark, "similar-texts")
    _candidates(texts, words, percent, _parts(texts)).write.parquet(f"{path}/found")
    found = spark.read.schema(_SCHEMA).parquet(f"{path}/found")
    members = _opened(found, DOCS, _DOC, ["id", "key", "name", "size"])
    pairs = _opened(found, PAIRS, _PAIR, ["a", "b"]).distinct()
    lists = _opened(found, FOUND, _FOUND, ["list", "name", "size", "alone", "average"]).distinct().checkpoint()

    # one text of each set that is compared
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("name")).unionAll(lists.select("name")).distinct()
    chosen = members.join(wanted, "name").groupBy("name").agg(F.min(F.struct("id", "key")).alias("x")).select("name", "x.id", "x.key").checkpoint()

    def elements_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in hashing.blocks(batch.column(1), HASHED_BYTES):
                hashes, bounds = sets(block, words)
                values = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([batch.column(0).slice(block.first, len(values)), pa.array(values, pa.binary())], names=["name", "elements"])

    if chosen.count() <= SHARED_TEXTS:
        chosen = F.broadcast(chosen)  # else the join moves every text
    compared = texts.join(chosen, ["id", "key"]).dropDuplicates(["name"]).select("name", "text")
    compared.mapInArrow(elements_of, "name long, elements binary").write.parquet(f"{path}/sets")
    elements = spark.read.schema("name long, elements binary").parquet(f"{path}/sets")

    links = _compared(pairs, elements, percent).checkpoint()
    placed = _mixed(lists, _components(links))
    links = links.unionAll(_compared(_rest_of_short_lists(placed, percent), elements, percent)).checkpoint()
    placed = _mixed(placed.where("length > %d" % SHORT_LIST).drop("component", "length"), _components(links))
    labels = _components(links.unionAll(_compared_in_chunks(placed, elements, percent)))
    return members.join(labels, "name", "left").select("id", "key", "size", "name", F.coalesce("component", "name").alias("component"))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("key"), text.alias("text"))


def group(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: doc_id, n_shingles, set_id and component_id.

    Words are runs of anything but ASCII white space, ASCII letters in either case. A
    text's set holds its distinct runs of ``words`` words; a shorter text's whole word
    sequence is one element. Two texts link when their sets have at least ``percent`` of
    100 elements of their union in common. component_id is the smallest id that links
    lead to, the row's own included; set_id names equal sets. Texts without words, or
    null, link with nothing. Ids are integers; a null id is no smallest id, unless all are
    null. Rows that repeat are linked, as equal texts are; other columns are ignored.
    """
    rows = _grouped(_keyed(docs, id_col, text_col), words, percent)
    smallest = rows.where("size > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    out = rows.join(smallest, "component", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    real = lambda c: F.when(F.col(c) != _NO_ID, F.col(c))
    return out.select(real("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("name").alias("set_id"), real("component_id").alias("component_id"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without all but one of each group: that with the smallest id stays.

    Groups are those of ``group``. Rows without words stay. Of rows that repeat an id and
    a text, one stays.
    """
    names = docs.columns
    keys = _keyed(docs, id_col, text_col)
    rows = _grouped(keys, words, percent)
    chosen = rows.where("size > 0").groupBy("component").agg(F.min(F.struct("id", "key")).alias("x")).select("x.id", "x.key", F.lit(True).alias("one"))
    empty = rows.where("size = 0").select("id", "key", F.lit(False).alias("one")).distinct()
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(_NO_ID)).alias("id"), F.xxhash64(text).alias("key"))
    held = held.join(chosen.unionAll(empty), ["id", "key"])
    copy = F.row_number().over(Window.partitionBy("id", "key").orderBy(F.lit(0)))
    return held.withColumn("copy", copy).where("copy = 1 OR NOT one").select(*[F.col("row").getField(c).alias(c) for c in names])
