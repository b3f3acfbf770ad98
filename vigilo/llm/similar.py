"""Exact Jaccard join of documents on their word shingles.

Jaccard distance is a metric, but almost all documents lie at distance 1 from
one another, so pivots can only part documents that share something.  The
join therefore narrows down in steps that never lose a link:

1. Documents with equal shingle sets are one.
2. A document with a similar one shares all but a few of its shingles with
   others; documents with more shingles of their own drop out.
3. Of two similar documents' shingles, ordered by hash, one among the first
   few is common to both.  The documents that share such a shingle form a
   region around the smallest of them.  Shingles that very many documents hold
   come last in the order, so that a widespread passage forms no region.
4. Within a region, pivot documents create Voronoi cells.  A document also
   joins every cell whose pivot is no further than its own pivot plus twice
   the greatest distance of a link: by the triangle inequality all its
   partners are then met.  Cells are split again until they are small, and
   compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.components import components
from vigilo.llm.storage import stored
from vigilo.llm.words import buffers, mix, row_of, shingles, slices, word_hashes
from vigilo.sources.tables import BROADCAST_MAX_ROWS

#: Share of the shingle space that step 2 looks at, and the set size up to which it looks at all.
SHARE, SMALL = 0.3, 160
#: Documents compared at once; larger regions are cut into parts that share their pivots.
PART, PIVOTS, CELL = 2000, 64, 1000
#: How often shingles that crowd a region are looked for.
ROUNDS = 4
#: A shingle that so few members of a region hold is counted pair by pair.
FEW = 12
_SLICE_BYTES = 6 << 20
#: Shingles travel in buckets by the first bits of their hashes.  Each takes ten bytes: the next 32 bits of its hash, 47 bits
#: of its owner's, and whether it counts.  Hashes cut short can only make a shingle look repeated, which loses no link.
_BITS = 14
_SENT = np.dtype([("shingle", "<u4"), ("owner", "<u4"), ("rest", "<u2")])
_MANY = np.int64(2**47 - 1)
_COUNTS = "owner long, doc long, n long, spare long"
_SCANNED = f"{_COUNTS}, bucket long, packed binary"


def _named(columns: list, schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in schema.split(", ")])


def _prints(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 63-bit hash per shingle set."""
    total = np.r_[np.uint64(0), np.cumsum(mix(found ^ np.uint64(0x51ED270B)))]
    return (mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)) >> np.uint64(1)).view(np.int64)


def _scanner(words: int, percent: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per document, and the shingles that another slice may repeat.

        ``spare`` is how many more own shingles a document may have: what it may lack in common with a similar one,
        less its shingles that nothing in the slice repeats.  A shingle that the slice repeats leaves it once.
        """
        for batch in batches:
            for rows in slices(batch, "text", _SLICE_BYTES):
                found, bounds = shingles(*word_hashes(*buffers(rows.column("text"))), words)
                n, owners = np.diff(bounds), _prints(found, bounds)
                first = np.zeros(len(n), bool)
                first[np.unique(owners, return_index=True)[1]] = True
                row = row_of(bounds)
                sampled = found < np.uint64(int(SHARE * 2**64))
                sent = first[row] & (sampled | (n <= SMALL)[row])
                found, row, sampled = found[sent], row[sent], sampled[sent]
                counted = sampled | (n <= SMALL * percent // 100)[row]
                order = np.argsort(found, kind="stable")
                found, row, counted = found[order], row[order], counted[order]
                new = np.r_[True, found[1:] != found[:-1]] if len(found) else np.zeros(0, bool)
                alone = new & np.r_[new[1:], True] if len(found) else new
                own = np.bincount(row[alone & counted], minlength=len(n))
                spare = np.where(first, (100 - percent) * n // 100 - own, 0)
                many = new & ~alone
                yield _named([pa.array(owners), rows.column("doc"), pa.array(n), pa.array(spare), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.binary())], _SCANNED)
                code = (np.where(many, _MANY, owners[row] >> 16) * 2 + (counted & alone))[new]
                found, sent = found[new], np.zeros(len(code), _SENT)
                sent["shingle"], sent["owner"], sent["rest"] = found >> np.uint64(32 - _BITS) & np.uint64(2**32 - 1), code >> 16, code & 0xFFFF
                buckets, starts = np.unique(found >> np.uint64(64 - _BITS), return_index=True)
                packed = [part.tobytes() for part in np.split(sent, starts[1:])] if len(starts) else []
                yield _named([*[pa.nulls(len(starts), pa.int64())] * 4, pa.array(buckets.astype(np.int64)), pa.array(packed, pa.binary())], _SCANNED)

    return scan


def _recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted buckets of shingles into what each owner's repeated ones add to its ``spare``; passes document rows on.

    The owners of these sums are the 47 bits that travelled with the shingles.
    """
    def counted(shingle: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(shingle, kind="stable")
        shingle, code = shingle[order], code[order]
        owner, starts = code >> 1, np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]][:len(shingle)])
        several = np.minimum.reduceat(owner, starts) != np.maximum.reduceat(owner, starts) if len(starts) else starts > 0
        repeated = np.repeat(several, np.diff(np.r_[starts, len(owner)]))
        owners, n = np.unique(owner[repeated & (code & 1 > 0)], return_counts=True)
        return _named([pa.array(owners, pa.int64()), *[pa.nulls(len(owners), pa.int64())] * 2, pa.array(n, pa.int64())], _COUNTS)

    held = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        there = batch.column("bucket").is_valid()
        yield batch.filter(pa.array(~np.asarray(there))).select(["owner", "doc", "n", "spare"])
        rows = batch.filter(there)
        if rows.num_rows:
            packed, bucket = rows.column("packed").to_pylist(), rows.column("bucket").to_numpy()
            sent = np.frombuffer(b"".join(packed), _SENT)
            shingle = np.repeat(bucket, [len(part) // _SENT.itemsize for part in packed]) << 32 | sent["shingle"]
            held = [np.concatenate([held[0], shingle]), np.concatenate([held[1], sent["owner"].astype(np.int64) << 16 | sent["rest"]])]
            last = held[0] >> 32 == bucket[-1]
            yield counted(*(h[~last] for h in held))
            held = [h[last] for h in held]
    yield counted(*held)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The intersection size of every two sets."""
    sizes = np.array([len(s) for s in sets], np.int64)
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(place, minlength=len(values)) > 1
    columns = np.cumsum(shared) - 1
    owner, place = owner[shared[place]], columns[place[shared[place]]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    held_by = np.bincount(place, minlength=int(shared.sum()))[place]
    common, wide = np.zeros((len(sets), len(sets)), np.float32), 4096
    # Shingles of few members: count their pairs; the others: multiply the matrix of who holds which.
    few, whose = place[held_by <= FEW], owner[held_by <= FEW]
    pairs = [whose[:-k][few[:-k] == few[k:]] * len(sets) + whose[k:][few[:-k] == few[k:]] for k in range(1, min(FEW, len(few)))]
    if pairs:
        code, n = np.unique(np.concatenate(pairs), return_counts=True)
        common[code // len(sets), code % len(sets)] = n
        common += common.T
        common[np.arange(len(sets)), np.arange(len(sets))] = 0
    owner, place = owner[held_by > FEW], np.unique(place[held_by > FEW], return_inverse=True)[1]
    for low in range(0, int(place.max(initial=-1)) + 1, wide):
        a, b = np.searchsorted(place, [low, low + wide])
        block = np.zeros((len(sets), min(wide, int(place[b - 1]) - low + 1)), np.float32)
        block[owner[a:b], place[a:b] - low] = 1
        common += block @ block.T
    common[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return common


def _rows(n: int) -> Iterator[slice]:
    """Slices of rows of an ``n`` x ``n`` matrix that are small enough to copy."""
    step = max(1, (1 << 20) // max(1, n))
    return (slice(at, at + step) for at in range(0, n, step))


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest member that each member's links lead to."""
    labels = np.arange(len(links))
    while True:
        new = np.concatenate([np.where(links[part], labels[None, :], len(links)).min(axis=1) for part in _rows(len(links))])
        new = np.minimum(new, labels)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def join_region(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index that links lead to, links being at least ``percent`` similar sets.

    Large regions are split into the Voronoi cells of some of their members, with every set in each cell where it may
    have a partner, as long as that makes the work less.
    """
    n = len(sets)
    if n > CELL:
        pivots = np.linspace(0, n - 1, 8).astype(int)
        sizes = np.array([len(s) for s in sets])
        common = np.stack([[len(np.intersect1d(sets[p], s, assume_unique=True)) for s in sets] for p in pivots])
        distance = 1 - common / (sizes[None, :] + sizes[pivots][:, None] - common)
        nearest, reach = distance.min(axis=0), 1 - percent / 100 + 1e-9
        # Sets that share nothing with any pivot have a cell of their own, with all that may be similar to them.
        cells = np.vstack([(distance <= nearest + 2 * reach) & (nearest < 1), nearest >= 1 - reach])
        if (cells.sum(axis=1) ** 2).sum() < 0.7 * n * n and cells.sum(axis=1).max() < n:
            links = np.eye(n, dtype=bool)
            for cell in cells:
                inside = np.flatnonzero(cell)
                if len(inside):
                    roots = inside[join_region([sets[i] for i in inside], percent)]
                    links[inside, roots] = links[roots, inside] = True
            return _roots(links)
    common, sizes = _common(sets), np.array([len(s) for s in sets])
    links = [100 * (shared := common[part].astype(np.int64)) >= percent * (sizes[part, None] + sizes[None, :] - shared) for part in _rows(n)]
    return _roots(np.concatenate(links))


def may_link(samples: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which members of a region may have a similar one there, from the upper halves of the shingles that step 2 looks at.

    A member drops out when the others repeat too few of its shingles, which may in turn let more drop out.
    """
    value, row = np.concatenate(samples), np.repeat(np.arange(len(samples)), [len(s) for s in samples])
    counted = (value < int(SHARE * 2**32)) | (sizes <= SMALL * percent // 100)[row]
    place = np.unique(value, return_inverse=True)[1]
    there = np.ones(len(samples), bool)
    while True:
        alive = there[row]
        own = counted & (np.bincount(place[alive], minlength=len(place) + 1)[place] < 2)
        left = there & (np.bincount(row[own], minlength=len(samples)) <= (100 - percent) * sizes // 100)
        if left.sum() == there.sum():
            break
        there = left
    # The same for every two that are left: what one of them lacks of the other's.
    rows, found = np.flatnonzero(there), np.zeros(len(there), bool)
    if len(rows) > 1:
        sets = [np.unique(samples[k][samples[k] < int(SHARE * 2**32)]) for k in rows]
        common, spare = _common(sets), (100 - percent) * sizes[rows] // 100 - np.array([len(s) for s in sets])
        common[np.arange(len(rows)), np.arange(len(rows))] = -np.inf
        for part in _rows(len(rows)):
            found[rows[part]] = (common[part] + np.minimum(spare[part, None], spare[None, :]) >= 0).any(axis=1)
    return found


def _pruner(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows of sorted regions whose documents may have a partner in their region."""
        def pruned(region: np.ndarray, doc: np.ndarray, n: np.ndarray, samples: list) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, region[1:] != region[:-1], True]) if len(region) else [0]
            there = np.zeros(len(region), bool)
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1:
                    there[a:b] = may_link([np.frombuffer(s, np.uint32) for s in samples[a:b]], n[a:b], percent)
            return pa.RecordBatch.from_arrays([pa.array(region[there]), pa.array(doc[there])], names=["region", "doc"])

        held = [np.zeros(0, np.int64)] * 3 + [[]]
        for batch in batches:
            if batch.num_rows:
                held = [*(np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, ("region", "doc", "n"))), held[3] + batch.column("sample").to_pylist()]
                cut = int(np.searchsorted(held[0], held[0][-1]))
                yield pruned(*(h[:cut] for h in held))
                held = [h[cut:] for h in held]
        yield pruned(*held)

    return run


def _part_joiner(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Joins each part of a region as soon as all its rows are there.

        Gives links, and of a region in several parts the documents that the pivots' largest component doesn't
        reach: only these can have partners in other parts that matter.
        """
        def joined(rows: list[tuple]) -> tuple[list, list, list]:
            # A pivot is in its own part twice; its row as a pivot counts, so that all parts choose the same main group.
            rows = list({r[2]: r for r in sorted(rows, key=lambda r: (r[2], r[3]))}.values())
            docs = [r[2] for r in rows]
            roots = join_region([np.frombuffer(r[4], np.uint64) for r in rows], percent)
            a, b = docs[:], [docs[k] for k in roots]
            pivots = [k for k, r in enumerate(rows) if r[3]]
            if not pivots:
                return a, b, [None] * len(a)
            among = join_region([np.frombuffer(rows[k][4], np.uint64) for k in pivots], percent)
            main = roots[pivots[int(np.bincount(among).argmax())]]
            return a, b, [rows[0][0] if root != main else None for root in roots]

        held, key = [], None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("region", "part", "doc", "pivot", "shingles"))):
                if row[:2] != key:
                    if len(held) > 1:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in joined(held)], names=["a", "b", "open"])
                    held, key = [], row[:2]
                held.append(row)
        if len(held) > 1:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in joined(held)], names=["a", "b", "open"])

    return run


def _to_all(rows: DataFrame) -> DataFrame:
    """A stored table of keys for a join with texts or shingle sets, which stay where they are as long as the keys are few enough to send to all."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_MAX_ROWS else rows


def without_covered(members: DataFrame) -> DataFrame:
    """``region`` and ``doc`` without regions whose documents all are in one earlier region too: their pairs meet there."""
    members = members.distinct()
    earliest = members.groupBy("doc").agg(F.min("region").alias("host"))
    regions = members.join(earliest, "doc").groupBy("region").agg(F.max("host").alias("host"), F.count(F.lit(1)).alias("rows")).where("host < region")
    covered = (members.join(regions, "region").join(members.select(F.col("region").alias("host"), "doc"), ["host", "doc"])
               .groupBy("region", "rows").agg(F.count(F.lit(1)).alias("there")).where("there = rows"))
    return members.join(covered.select("region"), "region", "left_anti")


def first_shingles(shingles: np.ndarray, crowded: np.ndarray, percent: int) -> np.ndarray:
    """Of a set in order so many shingles that a similar set has one of them among its own first; those in ``crowded`` come last."""
    late = np.isin(shingles, crowded)
    return np.r_[shingles[~late], shingles[late]][:(100 - percent) * len(shingles) // 100 + 1]


def _region_keys(sets: DataFrame, percent: int) -> DataFrame:
    """``doc``, ``n`` and ``key`` for the first shingles of every set.

    Shingles that more than ``PART`` documents have among their first ones are put last, and so are those that then come
    forward, for a few rounds.  Any order finds all links; there are at most a ``PART``-th as many such shingles as keys.
    """
    keys, crowded = sets.select("doc", "n", F.explode("keys").alias("key")), np.zeros(0, np.uint64)

    def ordered(last: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                firsts = [first_shingles(np.frombuffer(s, np.uint64), last, percent) for s in batch.column("shingles").to_pylist()]
                row = np.repeat(np.arange(len(firsts)), [len(f) for f in firsts])
                key = np.concatenate([*firsts, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(row)), batch.column("n").take(pa.array(row)), pa.array(key)], names=["doc", "n", "key"])
        return run

    for _ in range(ROUNDS):
        found = keys.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > PART).select("key").collect()
        more = np.union1d(crowded, np.array([r["key"] for r in found], np.int64).view(np.uint64))
        if len(more) == len(crowded):
            break
        crowded = more
        keys = stored(sets.select("doc", "n", "shingles").mapInArrow(ordered(crowded), "doc long, n long, key long"), "region-keys")
    return keys


def _similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets of ``doc``, ``n``, ``keys``, ``sample`` and ``shingles``."""
    keys = _region_keys(sets, percent)
    firsts = keys.groupBy("key").agg(F.min("doc").alias("region"), F.count(F.lit(1)).alias("rows")).where("rows > 1").select("key", "region")
    members = stored(keys.join(firsts, "key").select("region", "doc", "n").distinct(), "regions")
    portions = F.greatest(F.ceil(F.count(F.lit(1)) / PART), F.ceil(F.sum("n") / (PART * 1000))).cast("int")
    sizes = members.groupBy("region").agg(portions.alias("parts"), F.count(F.lit(1)).alias("rows"))
    placed = members.join(sizes, "region").withColumn("part", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    large = placed.where("parts > 1")
    sampled = sets.select("doc", "sample").join(_to_all(stored(placed.where("parts = 1").select("region", "doc", "n"), "small-regions")), "doc")
    pruned = sampled.repartition("region").sortWithinPartitions("region").mapInArrow(_pruner(percent), "region long, doc long")
    small = without_covered(stored(pruned, "pruned-regions"))
    # The pivots of a large region go to all its parts: its first document, so that no part is without one, and others by
    # a hash, as many as about double a part of long documents at most.
    share = F.least(PIVOTS / F.col("rows"), 1 / F.col("parts"))
    pivot = (F.col("doc") == F.col("region")) | (F.pmod(F.xxhash64("doc", F.lit("pivot")), F.lit(1_000_000_007)) < share * 1_000_000_007)
    copies = large.where(pivot).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("pivot", F.lit(True))
    placing = ["region", "part", "doc", "pivot"]
    groups = small.withColumn("part", F.lit(0)).unionByName(large.select("region", "part", "doc")).withColumn("pivot", F.lit(False)).unionByName(copies.select(placing))

    def joined(rows: DataFrame) -> DataFrame:
        full = sets.select("doc", "shingles").join(_to_all(stored(rows.select("region", "part", "doc", "pivot"), "region-members")), "doc")
        return full.repartition("region", "part").sortWithinPartitions("region", "part").mapInArrow(_part_joiner(percent), "a long, b long, open long")

    links = stored(joined(groups), "region-links")
    # Documents that a large region's pivots don't reach meet each of its parts, in portions as large as a part.
    left = links.where("open is not null").select(F.col("open").alias("region"), F.col("a").alias("doc")).distinct()
    if not left.isEmpty():
        left = left.join(large.select("region", "doc", "n", "parts"), ["region", "doc"])
        counts = left.groupBy("region").agg(portions.alias("portions"))
        left = left.join(counts, "region").withColumn("portion", F.pmod(F.xxhash64("doc", F.lit("left")), F.col("portions")).cast("int"))
        there = left.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        all_parts = large.join(counts, "region").withColumn("portion", F.explode(F.sequence(F.lit(0), F.col("portions") - 1)))
        both = there.select("region", "doc", "part", "portion", "parts").unionByName(all_parts.select("region", "doc", "part", "portion", "parts"))
        both = both.withColumn("part", F.col("part") + F.col("parts") * F.col("portion")).withColumn("pivot", F.lit(False))
        links = links.unionByName(joined(both))
    return links.where("a != b").select("a", "b")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    Documents are linked when ``100 * intersection >= percent * union`` of their ``words``-word shingle sets; the
    component is the smallest key that links lead to.  ``key`` is an integer, and rows with a null key are left out.  Null
    texts and texts without words have no shingles and no links.
    """
    source = docs.select(docs[key].cast("long").alias("doc"), docs[text].alias("text")).where("doc is not null")
    counts = stored(source.mapInArrow(_scanner(words, percent), _SCANNED).repartition(F.coalesce("bucket", "owner")).sortWithinPartitions("bucket")
                    .mapInArrow(_recount, _COUNTS), "shingle-counts")
    repeated = counts.where("doc is null").groupBy(F.col("owner").alias("code")).agg(F.sum("spare").alias("more"))
    owners = counts.where("doc is not null").groupBy("owner").agg(F.min("doc").alias("first"), F.sum("spare").alias("spare"), F.max("n").alias("n"))
    spare = F.col("spare") + F.coalesce("more", F.lit(0))
    candidates = stored(owners.where("n > 0").join(repeated, F.shiftright("owner", 16) == F.col("code"), "left").where(spare >= 0)
                        .select(F.col("first").alias("doc")), "candidates")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 2 << 20):
                found, bounds = shingles(*word_hashes(*buffers(rows.column("text"))), words)
                sets = [found[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), pa.array(np.diff(bounds)), pa.array([s[:(100 - percent) * len(s) // 100 + 1].view(np.int64) for s in sets], pa.list_(pa.int64())),
                     pa.array([(s[s < np.uint64(int(SHARE * 2**64))] if len(s) > SMALL else s).view(np.uint32)[1::2].tobytes() for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc", "n", "keys", "sample", "shingles"])

    sets = stored(source.join(_to_all(candidates), "doc").mapInArrow(full, "doc long, n long, keys array<long>, sample binary, shingles binary"), "shingle-sets")
    groups = components(_similar_links(sets, percent))
    known = owners.join(groups, F.col("first") == F.col("node"), "left").select("owner", F.coalesce("component", "first").alias("component"))
    rows = counts.where("doc is not null").join(known, "owner")
    return rows.select(F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"))


def drop_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85) -> DataFrame:
    """``docs``, all columns, with only the smallest key of each component; rows with a null key stay."""
    found = similar_documents(docs, key, text, words, percent)
    later = found.where(F.col("component_id") != F.col(key)).select(F.col(key).alias("_later")).distinct()
    return docs.join(later, docs[key].cast("long") == F.col("_later"), "left_anti")
