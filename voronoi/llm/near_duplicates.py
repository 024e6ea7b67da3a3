"""Near-duplicate groups by BagMinHash, banding and exact multiset overlap.

Equal texts are one class from the start. The classes' signatures are cut into
bands, and classes that agree in a band are candidates. In each such bucket the
classes are first compared with the one that meets most others, which joins the bulk of a group of
copies without comparing all pairs. Classes that still share a bucket with others they are not
joined to are then compared wherever they share a rare shingle as all similar
texts do, so no link between different texts is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voronoi.llm.bagminhash import (
    band_hashes,
    overlap,
    packed_shingles,
    shingle_counts,
    signatures,
)
from voronoi.llm.components import connected_components
from voronoi.llm.filters import hash_filter
from voronoi.llm.storage import small_batches, stored
from voronoi.llm.words import mix, run_hashes, slices, split_words
from voronoi.operators.kmeans import uniform01


def text_sketches(documents: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """``doc_id, content, bands`` of every text with words; equal word sequences share ``content``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                words = split_words(part.column("text"))
                found = signatures(*shingle_counts(words, shingle), part.num_rows, bands * rows)
                full = np.flatnonzero(np.diff(words.first))
                # Each word's hash is tied to its place in the text, so order matters.
                place = np.arange(len(words.hash)) - np.repeat(words.first[:-1],
                                                               np.diff(words.first))
                content = [np.add.reduceat(mix(words.hash + mix(place.astype(np.uint64) + salt)),
                                           words.first[full]) if len(full) else np.zeros(0, "u8")
                           for salt in (np.uint64(1), np.uint64(1 << 40))]
                values = band_hashes(found[full], bands).view(np.int64)
                edges = pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(full)),
                     pa.array([c.tobytes() for c in np.stack(content, 1)], pa.binary()),
                     pa.ListArray.from_arrays(edges, pa.array(values.ravel()))],
                    ["doc_id", "content", "bands"])

    return documents.mapInArrow(sketch, "doc_id long, content binary, bands array<long>")


def similar_pairs(pairs: DataFrame, documents: DataFrame, shingle: int,
                  least: float) -> DataFrame:
    """The pairs ``a, b`` of document ids whose shingle multisets overlap enough."""
    def shingles(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), packed_shingles(split_words(part.column("text")), shingle)],
            ["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [overlap(a.as_py(), b.as_py()) >= least
                     for a, b in zip(batch.column("one"), batch.column("other"), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    texts = stored(_picked(documents, ids, shingles, "doc_id long, shingles binary"), "shingles")
    one = texts.select(F.col("doc_id").alias("a"), F.col("shingles").alias("one"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("shingles").alias("other"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other") \
        .mapInArrow(compare, "a long, b long")


# Classes in a large group, and how many of them a bucket's other classes are compared with.
_LARGE, _DRAWS = 16, 2
# Columns that number rows while duplicates are removed.
_ROW, _MARK = "__row", "__mark"
# Size of the table that counts shingles, as a power of two.
_SLOT_BITS = 18


def _still_apart(shared: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Bucket members with their component, from the buckets that hold several components.

    ``joined`` is the number of classes in the component.
    """
    if groups is None:
        return shared.withColumns({"component": F.col("class"), "joined": F.lit(1).cast("long")})
    sizes = groups.groupBy("component").agg(F.count("*").alias("joined"))
    placed = shared.join(groups.join(sizes, "component"), F.col("class") == F.col("node"), "left").select(
        "band", "value", "class", "company", F.coalesce("component", "class").alias("component"),
        F.coalesce("joined", F.lit(1)).alias("joined"))
    split = placed.groupBy("band", "value").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return placed.join(split.select("band", "value"), ["band", "value"])


def _pairs_with_heads(apart: DataFrame, groups_known: bool) -> DataFrame:
    """Classes with the heads of their buckets that are in other components: ``a, b``.

    At first the head is the class with the most ``company``. In a group of near copies that is the
    text from which the others were made, or one close to it, so it is similar to most of them.
    Each class is compared with the best head that it meets.

    Once groups are known, each bucket with a large one has several heads, drawn from it.
    The few classes that are left over meet many texts of the group, and those that are in a large
    group already are not compared again.
    """
    draws = [uniform01(n, "class", "band") for n in range(_DRAWS)] if groups_known else [F.lit(1.0)]
    heads = apart.groupBy("band", "value").agg(F.array(*(F.max(F.struct(
        "joined", (F.col("company") * chance).alias("score"), "class", "component"))
        for chance in draws)).alias("heads"))
    if groups_known:
        heads = heads.where(F.col("heads")[0]["joined"] >= _LARGE)
        apart = apart.where(F.col("joined") < _LARGE)
    met = apart.join(heads.withColumn("head", F.explode("heads")).drop("heads"), ["band", "value"]) \
        .where("component <> head.component")
    if not groups_known:
        met = met.groupBy("class").agg(F.max("head").alias("head"))
    return met.select(F.least("head.class", "class").alias("a"),
                      F.greatest("head.class", "class").alias("b")).distinct()


def _picked(documents: DataFrame, ids: DataFrame, prepare, schema: str) -> DataFrame:
    """``prepare(part)`` for the documents with the given ``id`` and few others.

    A filter of fixed size picks the rows where they are read, so other texts are not shuffled.
    """
    known = documents.sparkSession.sparkContext.broadcast(
        hash_filter(stored(ids.select(F.xxhash64("id").alias("id")).distinct(), "ids"), "id"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("mark").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in slices(batch.filter(pa.array(known.value.passes(marks))), "text", 1 << 20):
                yield prepare(part)

    return documents.select("doc_id", "text", F.xxhash64("doc_id").alias("mark")) \
        .mapInArrow(pick, schema)


def _tokens(part: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every shingle; the repeats of a shingle in a text differ."""
    document, value, count = shingle_counts(split_words(part.column("text")), shingle)
    first = np.repeat(np.cumsum(count) - count, count)
    repeat = (np.arange(len(first)) - first).astype(np.uint64)
    return np.repeat(document, count), mix(np.repeat(value, count) + (repeat << np.uint64(48)))


def _pairs_with_rare_shingles(apart: DataFrame, documents: DataFrame, shingle: int,
                              least: float) -> DataFrame:
    """Pairs of classes in different components that can be similar: ``a, b, low, high, shared``.

    ``low`` and ``high`` are their components, ``shared`` is how many first shingles they have in common.

    With all shingles in one fixed order, rare ones first, two similar texts share one
    among their first few. How many that is follows from the texts' sizes and the
    threshold. Texts that only have a frequent passage in common do not meet. The order may be
    rough, so shingles are counted in a table of fixed size.
    """
    classes = stored(apart.select(F.col("class").alias("id"), "component").distinct(), "classes-apart")

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        slot, n = np.unique(_tokens(part, shingle)[1] >> np.uint64(64 - _SLOT_BITS),
                            return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(n)],
                                          ["slot", "n"])

    with small_batches(documents.sparkSession):
        rows = _picked(documents, classes, count, "slot int, n long") \
            .groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << _SLOT_BITS, np.int64)
    table[rows.column("slot").to_numpy()] = rows.column("n").to_numpy()
    frequency = documents.sparkSession.sparkContext.broadcast(table)

    def first_ones(part: pa.RecordBatch) -> pa.RecordBatch:
        document, token = _tokens(part, shingle)
        order = np.lexsort((token, frequency.value[token >> np.uint64(64 - _SLOT_BITS)], document))
        document, token = document[order], token[order]
        size = np.bincount(document, minlength=part.num_rows)
        place = np.arange(len(token)) - (np.cumsum(size) - size)[document]
        size = size[document]
        # Overlap needed with a text of any suitable size, and with one at least as large.
        with_any = place <= size - np.ceil(least * size - 1e-9)
        with_larger = place <= size - np.ceil(2 * least / (1 + least) * size - 1e-9)
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id").take(pa.array(document[with_any])),
             pa.array(token[with_any].view(np.int64)), pa.array(size[with_any]),
             pa.array((size - place)[with_any]), pa.array(with_larger[with_any])],
            ["id", "token", "size", "rest", "early"])

    firsts = stored(_picked(documents, classes, first_ones,
                            "id long, token long, size long, rest long, early boolean")
                    .join(classes, "id"), "rare-shingles")
    small = firsts.where("early").select("token", F.col("id").alias("x"), F.col("size").alias("sx"),
                                         F.col("rest").alias("rx"), F.col("component").alias("cx"))
    large = firsts.select("token", F.col("id").alias("y"), F.col("size").alias("sy"),
                          F.col("rest").alias("ry"), F.col("component").alias("cy"))
    # From the first shingle they share on, the texts have no more in common than what is left.
    enough = F.least("rx", "ry") >= (F.col("sx") + F.col("sy")) * (least / (1 + least)) - 1e-6
    return small.join(large, (small.token == large.token) & (F.col("cx") != F.col("cy")) & enough
                      & (F.struct("sx", "x") < F.struct("sy", "y"))
                      & (F.col("sx") >= F.col("sy") * least - 1e-9)) \
        .groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"),
                 F.least("cx", "cy").alias("low"), F.greatest("cx", "cy").alias("high")) \
        .agg(F.count("*").alias("shared"))


def _pairs_left(pairs: DataFrame, compared: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``pairs`` that are not compared yet and whose components are not joined by now."""
    left = pairs.join(compared, ["a", "b"], "left_anti")
    for end in ("low", "high"):
        now = groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_now"))
        left = left.join(now, end, "left")
    return left.where("coalesce(low_now, low) <> coalesce(high_now, high)").select("a", "b")


def near_duplicate_groups(documents: DataFrame, shingle: int = 5, least: float = 0.8,
                          bands: int = 20, rows: int = 5) -> DataFrame:
    """``doc_id, group_id`` of every document; a group is named by its smallest ``doc_id``.

    Texts are linked if the multisets of their runs of ``shingle`` words have a weighted
    Jaccard similarity of ``least`` or more; groups are the connected components.
    Words are separated by ASCII white space. A pair with exactly ``least`` = 0.8 meets in no band with a
    chance below 1 in 2,500, a closer one more rarely still.

    Null, empty and blank texts are never duplicates: each is a group of its own. Texts with fewer
    than ``shingle`` words match only texts with the same words. Documents have distinct
    ids: rows that repeat an id are returned once, and a null id is left out.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .where(F.col("doc_id").isNotNull())
    sketches = stored(text_sketches(texts, shingle, bands, rows), "sketches")
    classes = stored(sketches.groupBy("content").agg(
        F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("class")), "classes")
    members = stored(classes.select("class", F.posexplode("bands").alias("band", "value")), "bands")

    # Buckets with one class hold no candidates.
    buckets = members.groupBy("band", "value").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(members.join(buckets, ["band", "value"]), "buckets")
    # How many others a class meets in all its buckets.
    company = shared.groupBy("class").agg(F.sum("size").alias("company"))
    shared = stored(shared.drop("size").join(company, "class"), "bucket-members")
    groups, links = None, None
    for step in ("first heads", "heads of large groups", "closest pairs", "other pairs"):
        if step == "closest pairs":
            apart = stored(_still_apart(shared, groups), "apart")
            close = stored(_pairs_with_rare_shingles(apart, texts, shingle, least), "pairs")
            # Mostly the closest pair joins two components, so the others need no comparison.
            pairs = closest = stored(close.groupBy("low", "high").agg(
                F.max(F.struct("shared", "a", "b")).alias("pair")).select("pair.a", "pair.b"), "closest-pairs")
        elif step == "other pairs":
            pairs = stored(_pairs_left(close, closest, groups), "pairs-left")
        else:
            apart = stored(_still_apart(shared, groups), "apart")
            pairs = stored(_pairs_with_heads(apart, groups is not None), "pairs")
        found = stored(similar_pairs(pairs, texts, shingle, least), "similar")
        if links is not None and found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links)

    named = sketches.select("doc_id", "content").join(
        classes.select("content", "class"), "content") \
        .join(groups, F.col("class") == F.col("node"), "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component", "class")).alias("group_id"))
    return texts.select("doc_id").distinct().join(named, "doc_id", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"))


def remove_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with the first row of each near-duplicate group, in the table's order.

    Rows are told apart by their place, not by ``doc_id``: a repeated id costs no text, and
    rows without one take part. Rows without words all stay. Only texts that may go are shuffled.
    """
    rows = stored(documents.withColumn(_ROW, F.monotonically_increasing_id()), "numbered-documents")
    gone = stored(near_duplicate_groups(rows.select(F.col(_ROW).alias("doc_id"), "text"))
                  .where("doc_id <> group_id").select(F.col("doc_id").alias(_ROW)), "later-copies")
    known = rows.sparkSession.sparkContext.broadcast(
        hash_filter(gone.select(F.xxhash64(_ROW).alias("mark")), "mark"))
    marked = rows.withColumn(_MARK, F.xxhash64(_ROW))

    def sift(suspected: bool) -> DataFrame:
        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                marks = batch.column(_MARK).to_numpy().view(np.uint64)
                yield batch.filter(pa.array(known.value.passes(marks) == suspected))
        return marked.mapInArrow(part, marked.schema)

    return sift(False).unionByName(sift(True).join(gone, _ROW, "left_anti")).select(*documents.columns)
