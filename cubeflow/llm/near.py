"""Near duplicates: documents whose sets of word shingles overlap enough, and what they reach.

1. Each text becomes a set of shingle numbers and a SetSketch: registers that hold
   exponentially spaced, truncated minima of hashes of the set (Ertl, "SetSketch:
   Filling the Gap between MinHash and HyperLogLog"). Equal sets are one from here on.
2. Sets that agree in all registers of a band meet in a bucket. There, the joint
   likelihood of two sketches tells which pairs may be similar. A bucket gives no
   pairs, only a spanning forest: what may be similar forms a family.
3. In each family, the full sets are compared, and only true links count.

Buckets and families too large for one task are cut into blocks, and each pair of
blocks is a task of its own, so every pair is still compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cubeflow.llm.components import components, local_roots
from cubeflow.llm.shingles import mix, shingle_set, word_numbers
from cubeflow.llm.tables import carried, row_numbers, stored, with_doc

BAND, BANDS = 3, 21
REGISTERS = BAND * BANDS
#: So close to 1 that registers of unrelated sets agree once in some 4000 times: buckets then
#: hold similar sets alone, however many sets there are.
BASE, RATE = 1.001, 20.0
#: How far below the wanted similarity an estimate may lie; about five standard errors.
MARGIN = 0.25
BUCKET_SETS = 4096
FAMILY_SHINGLES = 4_000_000

_MULTIPLIERS = np.random.default_rng(5).integers(1, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch of a set that is not empty. That of a union is the larger value in each register."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i : i + 2048] * _MULTIPLIERS[:, None]).min(axis=1), out=least)
    exponential = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.000001) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def _probability(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often one register exceeds the other when a share ``x`` of the union can make it, and the slope."""
    rest = 1 - x * (BASE - 1) / BASE
    return -np.log(rest) / np.log(BASE), (BASE - 1) / BASE / np.log(BASE) / rest


def may_reach(similarity: float, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Whether the most likely similarity of the sketches ``a`` and ``b`` (a row each) is at least
    ``similarity``: there, the joint likelihood of the registers must not fall yet."""
    share = size_a / (size_a + size_b)
    rest = 1 - share
    possible = np.minimum(size_a, size_b) >= similarity * np.maximum(size_a, size_b)
    more, slope_more = _probability(np.maximum(share - rest * similarity, 1e-9))
    less, slope_less = _probability(np.maximum(rest - share * similarity, 1e-9))
    fall_more, fall_less = rest * slope_more, share * slope_less
    n_more, n_equal = (a > b).sum(axis=1), (a == b).sum(axis=1)
    score = n_equal * (fall_more + fall_less) / (1 - more - less) - n_more * fall_more / more - (REGISTERS - n_more - n_equal) * fall_less / less
    return possible & (score >= 0)


def _sign(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, rows in row_numbers(batches):
            counts, keys, sketches = [], [], []
            for words in word_numbers(batch.column("text")):
                shingles = shingle_set(words, size)
                counts.append(len(shingles))
                some = len(shingles) > 0
                keys.append(set_key(shingles) if some else None)
                sketches.append(registers(shingles).tobytes() if some else None)
            columns = [pa.array(rows, pa.int64()), pa.array(counts, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "row", "n_shingles", "key", "sketch"])

    return run


def set_key(shingles: np.ndarray) -> int:
    """A number for the whole set, as a signed 64-bit integer."""
    total = mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def _groups(batches: Iterator[pa.RecordBatch], enough: int) -> Iterator[pa.Table]:
    """Tables of whole groups (equal ``bucket`` and ``block``, which arrive side by side), each
    of at least ``enough`` rows but the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) < enough:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        starts = np.flatnonzero(_changes(table))
        if starts[-1]:
            yield table.slice(0, starts[-1])
            held = table.slice(starts[-1]).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _changes(table: pa.Table) -> np.ndarray:
    """Whether each row starts a group."""
    new = np.ones(len(table), bool)
    bucket, block = table["bucket"].to_numpy(), table["block"].to_numpy()
    new[1:] = (bucket[1:] != bucket[:-1]) | (block[1:] != block[:-1])
    return new


def _forest(keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Edges that join what ``a`` - ``b`` joins, one for each node at most."""
    roots = local_roots(len(keys), a, b)
    other = np.flatnonzero(roots != np.arange(len(keys)))
    return pa.RecordBatch.from_arrays([pa.array(keys[other]), pa.array(keys[roots[other]])], ["a", "b"])


def _join_similar_sketches(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 20_000):
            group = np.cumsum(_changes(table))
            sizes = table["n_shingles"].to_numpy().astype(np.float64)
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), "<u2").reshape(-1, REGISTERS)
            found, distance = [np.empty((2, 0), np.int64)], 1
            first = np.arange(len(group))
            while len(first := first[first + distance < len(group)]) and len(first := first[group[first] == group[first + distance]]):
                second = first + distance
                near = may_reach(similarity, sketches[first], sketches[second], sizes[first], sizes[second])
                found.append(np.stack([first[near], second[near]]))
                distance += 1
            yield _forest(table["key"].to_numpy(), *np.concatenate(found, axis=1))

    return run


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of ``sets`` whose common part is at least ``percent`` of their union."""
    sizes = np.array([len(s) for s in sets])
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    owners, counts = owners[order], np.bincount(codes)
    starts, bounds = np.cumsum(counts) - counts, np.cumsum(sizes)
    found = [np.empty((2, 0), np.int64)]
    for i in range(len(sets) - 1):
        own = codes[bounds[i] - sizes[i] : bounds[i]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        lengths = counts[own]
        ends = np.cumsum(lengths)
        sharing = owners[np.arange(ends[-1]) + np.repeat(starts[own] - ends + lengths, lengths)]
        common = np.bincount(sharing, minlength=len(sets))[i + 1 :]
        near = np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[i] + sizes[i + 1 :] - common))) + i + 1
        found.append(np.stack([np.full(len(near), i), near]))
    return tuple(np.concatenate(found, axis=1))


def _join_similar_sets(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches, 1):
            starts = [*np.flatnonzero(_changes(table)), len(table)]
            sets = [shingle_set(words, size) for chunk in table["text"].chunks for words in word_numbers(chunk)]
            keys = table["key"].to_numpy()
            for begin, end in zip(starts, starts[1:]):
                yield _forest(keys[begin:end], *linked(sets[begin:end], percent))

    return run


def _in_blocks(frame: DataFrame, blocks: Column) -> DataFrame:
    """A row for each pair of blocks that ``key`` takes part in, numbered in ``block``; a group
    of one block keeps one row."""
    own = F.pmod(F.xxhash64("key"), "blocks")
    number = lambda i: F.least(own, i) * F.col("blocks") + F.greatest(own, i)
    return frame.withColumn("blocks", blocks).withColumn("block", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), number))).drop("blocks")


def _among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``row`` is not in ``wanted``.

    The hashes of the wanted rows are bits of a map of fixed size (at most 2048 pieces of 4 KB),
    so texts that a join would not match need not be shuffled for it."""
    place = F.pmod(F.xxhash64("row"), F.lit(1 << 26))
    piece, bit = F.floor(place / 32768), place % 32768
    bits = wanted.select(piece.alias("piece"), bit.alias("bit")).groupBy("piece").agg(F.bitmap_construct_agg("bit").alias("bits"))
    rows = rows.withColumns({"piece": piece, "bit": bit}).join(F.broadcast(bits), "piece")
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).drop("piece", "bit", "bits")


def _run_by_group(frame: DataFrame, function: Callable) -> DataFrame:
    return frame.repartition("bucket", "block").sortWithinPartitions("bucket", "block").mapInArrow(function, "a long, b long")


def mark_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bucket_sets: int = BUCKET_SETS,
    family_shingles: int = FAMILY_SHINGLES,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Every row of ``docs`` (its ``columns`` as struct ``doc``) with ``n_shingles``, the size of its set;
    ``component_id``, the smallest id it reaches over links; and ``kept``, true for one row of
    each component.

    Words are compared with A-Z as a-z. A text of fewer than ``shingle_words`` words has
    them all as one shingle; one without words (or null) has none and is linked with
    nothing. Two texts are linked if they share at least ``percent`` of the union of their
    sets. Rows with equal ids are rows of their own; a null id comes last.
    """
    signed = stored(
        docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text")).mapInArrow(
            _sign(shingle_words), with_doc(docs, "row long, n_shingles long, key long, sketch binary")
        ),
        "near-duplicates",
    )
    sets = stored(
        signed.where("key is not null").groupBy("key").agg(F.min("n_shingles").alias("n_shingles"), F.min("row").alias("row"), F.min("sketch").alias("sketch")),
        "distinct-sets",
    )

    width = 2 * BAND
    bands = F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("sketch", width * i + 1, width)) for i in range(BANDS)]))
    places = sets.select("key", bands.alias("bucket"))
    # Most buckets hold one set. Sketches are fetched only for those that others share.
    shared = places.groupBy("bucket").count().where("count > 1").select("bucket", F.ceil(F.col("count") / bucket_sets).alias("parts"))
    buckets = _in_blocks(places.join(shared, "bucket"), F.col("parts")).drop("parts").join(sets.drop("row"), "key")
    maybe = components(_run_by_group(buckets, _join_similar_sketches(percent / 100 - MARGIN)))

    family = F.coalesce("component", "key")
    heads = maybe.select(F.col("component").alias("node"), "component").distinct()
    members = stored(sets.drop("sketch").join(maybe.unionByName(heads), F.col("key") == F.col("node")).select("key", "row", "n_shingles", family.alias("bucket")), "families")
    weights = members.groupBy("bucket").agg(F.ceil(F.sum("n_shingles") / family_shingles).alias("parts"))
    members = _in_blocks(members.join(weights, "bucket"), F.col("parts")).drop("parts", "n_shingles")
    texts = _among(signed.select("row", F.col(f"doc.`{text_column}`").alias("text")), members.select("row"))
    links = components(_run_by_group(texts.join(members, "row").drop("row"), _join_similar_sets(shingle_words, percent)))

    rows = signed.select("row", "key", F.col(f"doc.`{id_column}`").alias("id")).where("key is not null")
    rows = rows.join(links, F.col("key") == F.col("node"), "left").select("row", "id", F.coalesce("component", "key").alias("component"))
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"))
    decided = rows.join(first, "component").select("row", F.col("first.id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("kept"))
    alone = F.col("n_shingles") == 0
    rows = signed.select(carried(docs, columns), "row", "n_shingles", F.col(f"doc.`{id_column}`").alias("id"))
    return rows.join(decided, "row", "left").select(
        "doc",
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | F.col("kept")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of :func:`mark_near_duplicates`."""
    return mark_near_duplicates(docs, id_column, text_column, shingle_words, percent).where("kept").select("doc.*")
