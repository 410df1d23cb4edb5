"""Exact Jaccard join on word shingles, by size-banded tiles and bitmap signatures.

If all sets are ordered in the same way, two similar sets share one of their first
shingles: with a similarity of 80 % or more, one of the first fifth.  A tile holds
the sets of a band of sizes that have one shingle among their first; only sets
that share a tile are ever compared.  The order puts rare shingles first, by
counts over the whole corpus in a fixed number of cells, so passages that many
documents share make few tiles.  In a tile, the bits by which two short signatures
differ bound the overlap from above; for pairs that pass, signatures as long as
the sets do so again.  What is left is decided by intersecting the sorted shingle
arrays, made anew from the texts of these pairs alone.

Sets that are equal are joined once, as one class.  In a tile of many similar
sets, each is first compared with the tile's most connected member alone; only
members that stay in different components afterwards are compared with each
other, so a large group of near copies needs about one comparison per copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.common import mix, shingle_sets, stored, text_of, utf8
from tapeworks.llm.components import connected_components

#: Cells in which shingles are counted to order them, a power of two.
CELLS = 1 << 16
#: 64-bit words of the short signature that goes with every row of a tile.
SIGNATURE_WORDS = 4
#: 64-bit words of a signature, at most, where all sets of a tile are compared.
TILE_WORDS = 32
#: Pairs of a tile whose longer signatures are compared at once.
PAIRS = 1 << 15
#: 64-bit words of the bitmap that says which texts a comparison needs.
BITMAP_WORDS = 1 << 20
#: Signatures compared with all others of their tile at once.
BLOCK = 512
#: Sets of a tile that one task compares; larger tiles are cut into parts of this size, met two by two.
TOGETHER = 4096
#: Turns in which the members of a tile meet one of them alone, before the rest meet each other.
STAR_TURNS = 3
#: Fields of a short signature.
BITS = [f"w{i}" for i in range(SIGNATURE_WORDS)]


def most_different(sizes: int, percent: int) -> int:
    """Shingles that are in one of two linked sets only, at most, if their sizes add up to ``sizes``."""
    return sizes * (100 - percent) // (100 + percent)


def band(size: int, percent: int) -> int:
    """The number of a set size's band; linked sets are in the same band or in neighbouring ones."""
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def tiles_of(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The tiles of a set given as its sorted shingle hashes.

    Two linked sets meet in the band of the larger one, under the first shingle
    that they share.  All shingles before it are in one set only, so the larger the
    sets of a band are, the fewer first shingles of a smaller set can lead there.
    """
    size = len(shingles)
    largest = size * 100 // percent
    if not size or not most_different(size + largest, percent):
        return shingles[:0]  # only equal sets are linked
    # the smallest linked set that meets this one in each band
    smallest = {band(size, percent): -(-size * percent // 100)} | _band_starts(size, largest, percent)
    order = np.argsort(counts[shingles & np.uint64(len(counts) - 1)], kind="stable")
    chosen = []
    for number, other in smallest.items():
        shared = -(-(size + other) * percent // (100 + percent))
        chosen.append(mix(shingles[order[: size - shared + 1]] + mix(np.uint64([number + 1]))))
    return np.concatenate(chosen)


def _band_starts(size: int, largest: int, percent: int) -> dict[int, int]:
    """The smallest size of each band after that of ``size``, up to that of ``largest``."""
    starts = {}
    for number in range(band(size, percent) + 1, band(largest, percent) + 1):
        below, start = size, largest
        while start - below > 1:
            middle = (below + start) // 2
            below, start = (below, middle) if band(middle, percent) >= number else (middle, start)
        starts[number] = start
    return starts


def signature(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which each shingle flips one bit: sets differ by at least as many shingles as bits.

    It has about one bit per shingle, so that it tells long texts apart as well as short ones.
    """
    width = 1 << max((64 * SIGNATURE_WORDS - 1).bit_length(), (max(len(shingles), 1) - 1).bit_length())
    bits = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(bits.astype(np.uint8), bitorder="little").view(np.uint64)


def folded(signatures: np.ndarray, words: int) -> np.ndarray:
    """Signatures (the last axis holds their words) cut to ``words`` words, as if they had been made that short."""
    while signatures.shape[-1] > words:
        half = signatures.shape[-1] // 2
        signatures = signatures[..., :half] ^ signatures[..., half:]
    return signatures


def _list_array(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    values = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.uint64).view(np.int64)))


def _cell_counts(words: int):
    """How many sets have a shingle in each cell, by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                sets = shingle_sets(*utf8(batch.slice(first, 1000).column("text")), words)
                counts += np.bincount((np.concatenate(sets) & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["cell", "n"])

    return run


def _sketch(words: int, percent: int, counts):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sets = shingle_sets(*utf8(part.column("text")), words)
                signatures = [signature(s) for s in sets]
                short = np.array([folded(s, SIGNATURE_WORDS) for s in signatures]).reshape(-1, SIGNATURE_WORDS).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([int(mix(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                     pa.StructArray.from_arrays([pa.array(word) for word in short.T.copy()], BITS),
                     pa.array([s.tobytes() for s in signatures], pa.binary()),
                     _list_array([tiles_of(s, percent, counts.value) for s in sets])],
                    ["id", "n_shingles", "set_hash", "bits", "signature", "tiles"])

    return run


def _similar(words: int, percent: int):
    """Keeps the pairs (a, b) whose texts ``x`` and ``y`` have similar enough sets.

    Pairs come sorted by ``a``, so the set of a text that many others are compared
    with is made once for all of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                changes = np.diff(part.column("a").dictionary_encode().indices.to_numpy(), prepend=-1) != 0
                own = shingle_sets(*utf8(part.column("x").filter(pa.array(changes))), words)
                keep = []
                for i, y in zip(np.cumsum(changes) - 1, shingle_sets(*utf8(part.column("y")), words), strict=True):
                    x = own[i]
                    shared = int((x[np.minimum(np.searchsorted(x, y), len(x) - 1)] == y).sum()) if len(x) else 0
                    keep.append(shared > 0 and shared * 100 >= (len(x) + len(y) - shared) * percent)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _texts_of(ids: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` with one of ``ids`` and few others, chosen before any text is shuffled.

    The ids set bits in a bitmap of fixed size, which is broadcast.
    """
    spot = F.pmod(F.xxhash64("id"), F.lit(64 * BITMAP_WORDS))
    word, bit = F.floor(spot / 64), (spot % 64).cast("int")
    bitmap = ids.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return texts.join(F.broadcast(bitmap), word == F.col("word")).where(F.getbit("bits", bit) == 1).drop("word", "bits")


def _close(x: str, y: str, percent: int) -> Column:
    """Whether sizes and short signatures of two sets, in the structs ``x`` and ``y``, leave room for a link."""
    a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differ = sum((F.bit_count(F.col(f"{x}.bits.{w}").bitwiseXOR(F.col(f"{y}.bits.{w}"))) for w in BITS), F.lit(0))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (differ * (100 + percent) <= (a + b) * (100 - percent))


def _possible(percent: int):
    """Keeps the pairs whose whole signatures leave room for enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [pc.binary_length(batch.column(c)).to_numpy() // 8 for c in ("x", "y")]
            for nx, ny in set(zip(*(n.tolist() for n in lengths), strict=True)):
                part = batch.filter(pa.array((lengths[0] == nx) & (lengths[1] == ny)))
                x, y = (folded(np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint64).reshape(part.num_rows, -1), min(nx, ny)) for c in ("x", "y"))
                sizes = part.column("na").to_numpy() + part.column("nb").to_numpy()
                differ = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
                yield part.select(["a", "b"]).filter(pa.array(differ <= sizes * (100 - percent) // (100 + percent)))

    return run


def _verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    kind = f"a {pairs.schema['a'].dataType.simpleString()}, b {pairs.schema['b'].dataType.simpleString()}"
    signed = lambda name, n, bits: classes.select(F.col("id").alias(name), F.col("n_shingles").alias(n), F.col("signature").alias(bits))
    pairs = stored(pairs.join(signed("b", "nb", "y"), "b").join(signed("a", "na", "x"), "a")
                   .mapInArrow(_possible(percent), kind))
    text_of_each = lambda name, text: _texts_of(pairs.select(F.col(name).alias("id")), texts).select(F.col("id").alias(name), F.col("text").alias(text))
    both = pairs.join(text_of_each("b", "y"), "b").join(text_of_each("a", "x"), "a")
    return both.select("a", "b", "x", "y").mapInArrow(_similar(words, percent), kind).distinct()


def _shortened(words: int):
    """Whole signatures (id, signature) cut to ``words`` words where they are longer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            short = [folded(np.frombuffer(s, np.uint64), words).tobytes() for s in batch.column("signature").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(short, pa.binary())], ["id", "signature"])

    return run


def _by_length(signatures: list[bytes]) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """The words that each signature has, and for each such number all signatures of that length or more cut to it."""
    lengths = np.array([len(s) // 8 for s in signatures])
    cut = {n: np.zeros((len(signatures), n), np.uint64) for n in np.unique(lengths).tolist()}
    for own in cut:
        rows = np.flatnonzero(lengths == own)
        whole = np.frombuffer(b"".join(signatures[i] for i in rows), np.uint64).reshape(len(rows), own)
        for n in cut:
            if n <= own:
                cut[n][rows] = folded(whole, n)
    return lengths, cut


def _compare_tiles(percent: int):
    """Pairs of different components in each tile whose signatures leave room for enough overlap.

    Short signatures say little about long texts, so pairs that pass them are compared
    by longer ones before they leave the tile.  Rows come sorted by tile; a tile may go
    on in the next batch.
    """

    def pairs(tile: pa.Table) -> Iterator[pa.RecordBatch]:
        tile = tile.combine_chunks().to_batches()[0]
        bits = np.stack([word.to_numpy() for word in tile.column("bits").flatten()], axis=1).view(np.uint64)
        sizes, group = tile.column("n_shingles").to_numpy(), tile.column("group").to_numpy()
        begins = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
        component = pa.array(tile.column("component")).dictionary_encode().indices.to_numpy()
        lengths, cut = _by_length(tile.column("signature").to_pylist())
        found_a, found_b = [], []

        def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            both, most = np.minimum(lengths[a], lengths[b]), (sizes[a] + sizes[b]) * (100 - percent) // (100 + percent)
            keep = np.zeros(len(a), bool)
            for n in np.unique(both).tolist():
                at = np.flatnonzero(both == n)
                keep[at] = np.bitwise_count(cut[n][a[at]] ^ cut[n][b[at]]).sum(axis=1, dtype=np.int64) <= most[at]
            return keep

        for start, stop in zip(begins[:-1], begins[1:], strict=True):
            for low in range(start, stop, BLOCK):
                block = slice(low, min(low + BLOCK, stop))
                for low2 in range(low, stop, BLOCK):
                    other = slice(low2, min(low2 + BLOCK, stop))
                    differ = np.bitwise_count(bits[block, None] ^ bits[None, other]).sum(axis=2, dtype=np.int64)
                    most = (sizes[block, None] + sizes[None, other]) * (100 - percent) // (100 + percent)
                    a, b = np.nonzero((differ <= most) & (component[block, None] != component[None, other]))
                    a, b = a + low, b + low2
                    a, b = a[a < b], b[a < b]
                    for first in range(0, len(a), PAIRS):
                        some_a, some_b = a[first : first + PAIRS], b[first : first + PAIRS]
                        keep = close(some_a, some_b)
                        found_a.append(some_a[keep])
                        found_b.append(some_b[keep])
        if found_a:
            ids = tile.column("id")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.concatenate(found_a))), ids.take(pa.array(np.concatenate(found_b)))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy()
            group = pa.array(np.cumsum(np.diff(tiles, prepend=tiles[0]) != 0))
            if waiting and waiting[-1].column("tile")[-1].as_py() != tiles[0]:
                yield from pairs(_grouped(waiting))
                waiting = []
            last = int(np.searchsorted(group.to_numpy(), group[-1].as_py()))
            if last:
                yield from pairs(_grouped([*waiting, batch.slice(0, last)]))
                waiting = []
            waiting.append(batch.slice(last))
        if waiting:
            yield from pairs(_grouped(waiting))

    def _grouped(parts: list[pa.RecordBatch]) -> pa.Table:
        table = pa.Table.from_batches(parts)
        tiles = table.column("tile").to_numpy()
        return table.append_column("group", pa.array(np.cumsum(np.diff(tiles, prepend=tiles[0]) != 0)))

    return run


def _shared_tiles(tiles: DataFrame) -> DataFrame:
    """The rows of ``tiles`` (tile, id) whose tile has more than one.

    They are counted in part before the shuffle, so no task gets all ids of a large tile.
    """
    counts = tiles.groupBy("tile").agg(F.count("*").alias("members")).where("members > 1")
    return tiles.join(counts, "tile", "left_semi")


def _cut_tiles(tiles: DataFrame, together: int) -> DataFrame:
    """``tiles`` with large ones cut up, so that any two sets of a tile still meet in one of its pieces.

    The sets of a large tile are dealt to parts; each piece holds two of the parts.
    """
    members = tiles.groupBy("tile").agg(F.ceil(F.count("*") / together).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("id"), "parts").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: (other != F.col("own")) | (F.col("parts") == 1))
    return (tiles.join(members, "tile").withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("tile", F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other"))).drop("parts", "own", "other"))


def jaccard_components(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                       words: int = 5, percent: int = 80, together: int = TOGETHER) -> DataFrame:
    """Groups of documents linked by the Jaccard similarity of their ``words``-word shingles.

    Two documents link when their shingle sets have ``percent`` % or more of their
    union in common.  Returns one row per document: its id, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to.  Words are separated by
    ASCII white space and compare without the case of A-Z.  A document with fewer
    words has its whole word sequence as its one shingle; one without words links
    with nothing.  No link between different texts is missed, however large a group.
    """
    texts = documents.select(F.col(id_col).alias("id"), text_of(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    cells = texts.mapInArrow(_cell_counts(words), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CELLS, np.int64)
    counts[cells["cell"]] = cells["n"]
    counts = documents.sparkSession.sparkContext.broadcast(counts)
    sketches = stored(texts.mapInArrow(_sketch(words, percent, counts), f"id {kind}, n_shingles long, set_hash long, bits struct<{', '.join(f'{w}: long' for w in BITS)}>, signature binary, tiles array<long>"))

    # equal sets are one class, which its smallest id stands for
    key = ["n_shingles", "set_hash", "bits"]
    sets_of = sketches.where("n_shingles > 0").groupBy(*key)
    classes = stored(sets_of.agg(F.min("id").alias("id")))
    firsts = sketches.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"])
    signatures = firsts.select("id", "n_shingles", "signature")
    shared = stored(_shared_tiles(firsts.select(F.explode("tiles").alias("tile"), "id")))

    # similar sets star-wise: each member with the one that shares most tiles with others
    ties = shared.groupBy("id").agg(F.count("*").alias("ties"))
    sets = classes.select("id", F.struct("n_shingles", "bits").alias("set"))
    open_tiles = stored(shared.join(ties, "id").join(sets, "id").withColumn("component", F.col("id")))
    links = roots = None
    rows = open_tiles.count()
    for _ in range(STAR_TURNS):
        if not rows:
            break
        pivots = stored(open_tiles.groupBy("tile").agg(F.max_by(F.struct("id", "component", "set"), F.struct("ties", F.xxhash64("id"))).alias("pivot")))
        pairs = (open_tiles.join(pivots.withColumn("other", F.col("pivot.set")), "tile")
                 .where((F.col("component") != F.col("pivot.component")) & _close("set", "other", percent))
                 .select(F.col("pivot.id").alias("a"), F.col("id").alias("b")).distinct())
        found = _verified(pairs, signatures, texts, words, percent)
        links = stored(found if links is None else links.unionByName(found))
        roots = connected_components(links, "a", "b")
        met = open_tiles.join(pivots.select("tile", F.col("pivot.id").alias("met")), "tile").where("id != met").drop("component", "met")
        labelled = met.join(roots.withColumnsRenamed({"node": "id", "root": "component"}), "id", "left")
        labelled = labelled.withColumn("component", F.coalesce("component", "id"))
        apart = labelled.groupBy("tile").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
        open_tiles = stored(labelled.join(apart.select("tile"), "tile", "left_semi"))
        before, rows = rows, open_tiles.count()
        if rows * 2 > before:
            break
    if rows:
        longer = (signatures.join(open_tiles.select("id").distinct(), "id", "left_semi").select("id", "signature")
                  .mapInArrow(_shortened(TILE_WORDS), f"id {kind}, signature binary"))
        pairs = (_cut_tiles(open_tiles, together).join(longer, "id")
                 .select("tile", "id", "component", "set.n_shingles", "set.bits", "signature")
                 .repartition("tile").sortWithinPartitions("tile")
                 .mapInArrow(_compare_tiles(percent), f"a {kind}, b {kind}").distinct())
        links = stored(links.unionByName(_verified(pairs, signatures, texts, words, percent)))
        roots = connected_components(links, "a", "b")

    by_class = classes.select(*key, F.col("id").alias("class_id"))
    result = sketches.select("id", *key).join(by_class, key, "left")
    if roots is not None:
        result = result.join(roots.withColumnsRenamed({"node": "class_id"}), "class_id", "left")
    else:
        result = result.withColumn("root", F.lit(None).cast(kind))
    return result.select(F.col("id").alias(id_col), "n_shingles", F.coalesce("root", "class_id", "id").alias("component_id"))
