"""Near-duplicate documents by an LSH forest over MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from attrition.llm.components import connected_components
from attrition.llm.encoding import text_slices
from attrition.llm.words import UNNAMED, hash_runs, hash_words, mix
from attrition.llm.workspace import Workspace
from attrition.session import cut_lineage
from attrition.sources.tables import read_table

SHINGLE_WORDS = 5
MINIMA = 128          # minima in a signature, 16 bits each
TREES = 16            # signature orders; each starts at another minimum
FIRST_DEPTH = 2       # minima that neighbours in an order share at least
REGION_SETS = 512     # a region with more sets is cut at twice the depth
ASKING_SETS = 512     # a tile of a region compares about so many sets
ANSWERING_SETS = 4096  # with about so many others
LONG_SET = 20_000     # pairs of larger sets are confirmed one by one, to bound a task's memory
MARGIN = 0.18         # estimates of a similarity stay within this distance (4.7 standard deviations)
_FACTORS = mix(np.arange(1, 2 * MINIMA + 1, dtype="u8")).astype("u4").reshape(2, MINIMA)


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text, with A to Z in lower case."""
    words, begin = hash_words(texts, fold_case=True)
    runs, out = hash_runs(words, SHINGLE_WORDS), []
    for start, end in zip(begin[:-1].tolist(), begin[1:].tolist()):
        if end - start >= SHINGLE_WORDS:
            found = np.sort(runs[start:end - SHINGLE_WORDS + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        else:  # the whole short text is one shingle
            out.append(hash_runs(words[start:end], end - start) + np.uint64(end - start) if end > start else runs[:0])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest shingle under each of ``MINIMA`` orders."""
    least = np.full(MINIMA, (1 << 32) - 1, "u4")
    for start in range(0, len(shingles), 4096):
        part = (shingles[start:start + 4096] >> np.uint64(32)).astype("u4")
        np.minimum(least, (part[:, None] * (_FACTORS[0] | np.uint32(1)) + _FACTORS[1]).min(0), out=least)
    return (mix(least.astype("u8")) >> np.uint64(48)).astype("<u2")


def _sketch(docs: DataFrame) -> DataFrame:
    """Per document: size and digest of its shingle set, and the set's signature.

    ``docs`` has ``key`` (``id`` and ``text_key``) and ``text``.
    """
    key = docs.schema["key"].dataType

    def run(batches):
        for keys, texts in text_slices(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys, key_type), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["key", "n_shingles", "set_key", "signature"])

    key_type = to_arrow_type(key)
    return (docs.mapInArrow(run, f"key {key.simpleString()}, n_shingles long, set_key binary, signature binary")
            .select("key.*", "n_shingles", "set_key", "signature"))


def _region(depth: int) -> Column:
    """Where a set stands in the order ``tree``: its first ``depth`` minima there."""
    step = 2 * MINIMA // TREES
    rotated = F.expr(f"concat(substring(signature, tree * {step} + 1), substring(signature, 1, tree * {step}))")
    return F.xxhash64("tree", F.substring(rotated, 1, 2 * depth))


def _sized(members: DataFrame, work: Workspace) -> DataFrame:
    """Members of regions with at least two sets, with the region's size."""
    sizes = members.groupBy("region").agg(F.count("*").alias("sets")).filter("sets > 1")
    return work.write(members.join(sizes, "region"))


def _whole_regions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by region (column 0), in tables that hold each region whole."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        regions = table.column(0).to_numpy()
        last = int(np.argmax(regions == regions[-1])) if len(regions) else 0
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None and len(rest):
        yield rest


def _alike(signatures: np.ndarray, sizes: np.ndarray, reps: np.ndarray, similarity: float) -> np.ndarray:
    """Estimated similarities within a region; 0 where sizes or estimate rule a link out.

    Each pair has a small addition of its own, the same in every region, so that
    equal estimates are ranked alike everywhere.
    """
    alike = np.empty((len(signatures), len(signatures)))
    for row, own in zip(alike, signatures):
        row[:] = (signatures == own).mean(1)
    impossible = (alike < similarity - MARGIN) | (np.minimum.outer(sizes, sizes) < similarity * np.maximum.outer(sizes, sizes))
    alike += mix((reps[:, None] ^ reps).view("u8")) / (2.0 ** 64 * 2 * MINIMA)
    alike[impossible] = 0
    return alike


def strongest_links(alike: np.ndarray) -> np.ndarray:
    """The links of a maximum spanning forest (Prim's algorithm).

    Every link outside it is bridged by links at least as strong, so these
    mostly show the groups without comparing all pairs.
    """
    best, to, left, links = alike[0].copy(), np.zeros(len(alike), int), np.ones(len(alike), bool), []
    left[0] = False
    for _ in range(len(alike) - 1):
        i = int(np.where(left, best, -1).argmax())
        left[i] = False
        if best[i] > 0:
            links.append((to[i], i))
        closer = alike[i] > best
        best[closer], to[closer] = alike[i][closer], i
    return np.array(links, int).reshape(-1, 2)


def _neighbours(sets: DataFrame, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """Sets by the regions of the forest that they share.

    Returns all regions at the first depth (``region``, ``rep``, ``tree``, ``sets``), and
    small ones (``region``, ``rep``): of at most ``REGION_SETS`` sets, cut deeper where
    needed. Of more sets that are equal in every minimum, each makes a region of
    its own with the smallest one.
    """
    signed = sets.select("rep", "signature")
    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1)))
    first = members = _sized(signed.select("rep", "signature", trees.alias("tree")).select("rep", "tree", _region(FIRST_DEPTH).alias("region")), work)
    depth, regions = FIRST_DEPTH, []
    while True:
        regions.append(members.filter(F.col("sets") <= REGION_SETS).select("region", "rep"))
        crowded = members.filter(F.col("sets") > REGION_SETS)
        if crowded.isEmpty():
            break
        if depth == MINIMA:
            hubs = crowded.groupBy("region").agg(F.min("rep").alias("hub"))
            pair = F.xxhash64("region", "rep").alias("region")
            spokes = crowded.join(hubs, "region").filter("hub < rep")
            regions += [spokes.select(pair, "rep"), spokes.select(pair, F.col("hub").alias("rep"))]
            break
        depth *= 2
        members = _sized(crowded.select("rep", "tree").join(signed, "rep").select("rep", "tree", _region(depth).alias("region")), work)

    return first, reduce(DataFrame.union, regions)


def _regions_of(table: pa.Table) -> Iterator[tuple[int, int]]:
    """Where each region of a sorted table begins and ends."""
    region = table.column(0).to_numpy()
    edges = np.flatnonzero(np.append(True, region[1:] != region[:-1])).tolist() + [len(region)]
    return zip(edges[:-1], edges[1:])


def _signatures(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u2").reshape(-1, MINIMA)


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    """Pairs with the place (``tile``) where their texts are compared together."""
    tile, a, b, size = (np.concatenate([np.empty(0, "i8"), *part]) for part in (zip(*found) if found else [[]] * 4))
    apart = mix((a ^ b).view("u8")).view("i8")
    tile = np.where(size > LONG_SET, apart, tile)
    return pa.RecordBatch.from_arrays([pa.array(tile), pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["tile", "a", "b"])


def _strongest_pairs(neighbours: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The strongest possible links of every small region: ``tile``, ``a``, ``b``."""

    def compare(batches):
        for table in _whole_regions(batches):
            region, rep, size = (table.column(i).to_numpy() for i in range(3))
            signatures, found = _signatures(table.column(3)), []
            for start, end in _regions_of(table):
                here = slice(start, end)
                links = strongest_links(_alike(signatures[here], size[here], rep[here], similarity)) + start
                found.append((region[links[:, 0]], rep[links[:, 0]], rep[links[:, 1]], size[links[:, 0]]))
            yield _pairs(found)

    return (neighbours.join(sets.select("rep", "n_shingles", "signature"), "rep").select("region", "rep", "n_shingles", "signature")
            .repartition("region").sortWithinPartitions("region").mapInArrow(compare, "tile long, a long, b long")
            .groupBy("a", "b").agg(F.min("tile").alias("tile")).select("tile", "a", "b"))


def _tiles(first: DataFrame, roots: DataFrame) -> DataFrame:
    """Regions in which several groups meet, dealt to tiles of bounded size.

    In every region the sets outside its largest group ask, and all sets answer.
    Each asking set meets each answering one in exactly one tile.
    """
    members = first.join(roots.toDF("rep", "root"), "rep", "left").select(
        "region", "tree", "rep", F.coalesce("root", "rep").alias("group"))
    largest = (members.groupBy("region", "group").agg(F.count("*").alias("n"))
               .groupBy("region").agg(F.sum("n").alias("sets"), F.max(F.struct("n", "group")).alias("main"))
               .filter("main.n < sets")
               .selectExpr("region", "main.group AS main", f"ceil((sets - main.n) / {ASKING_SETS}) AS asking_parts",
                           f"ceil(sets / {ANSWERING_SETS}) AS answering_parts"))
    placed = members.join(largest, "region").selectExpr(
        "*", "group <> main AS minor", "pmod(xxhash64(rep, 1), asking_parts) AS asks_in",
        "pmod(xxhash64(rep, 2), answering_parts) AS answers_in")
    answers = "transform(sequence(0L, asking_parts - 1), i -> struct(i AS asking, answers_in AS answering))"
    asks = "transform(sequence(0L, answering_parts - 1), i -> struct(asks_in AS asking, i AS answering))"
    return (placed.withColumn("cell", F.explode(F.expr(f"if(minor, array_union({answers}, {asks}), {answers})")))
            .selectExpr("xxhash64(region, cell.asking, cell.answering) AS tile", "rep", "tree", "group", "minor",
                        "minor AND cell.asking = asks_in AS asks", "cell.answering = answers_in AS answers"))


def _pairs_between(tiles: DataFrame, sets: DataFrame, similarity: float, strongest: bool) -> DataFrame:
    """Possible links between sets of different groups: ``tile``, ``a``, ``b``.

    With ``strongest``, one for each asking set, other group and tile; else all of them.
    """

    def compare(batches):
        for table in _whole_regions(batches):
            tile, rep, tree, group, minor, asks, answers, size = (
                table.column(i).to_numpy() for i in range(8))
            signatures, found = _signatures(table.column(8)), []
            for start, end in _regions_of(table):
                others = start + np.flatnonzero(answers[start:end])
                theirs, before = signatures[others], int(tree[start])
                for i in (start + np.flatnonzero(asks[start:end])).tolist():
                    equal = theirs == signatures[i]
                    alike = equal.mean(1)
                    possible = (alike >= similarity - MARGIN) & (group[others] != group[i]) & (~minor[others] | (rep[others] > rep[i]))
                    possible &= np.minimum(size[others], size[i]) >= similarity * np.maximum(size[others], size[i])
                    # Sets that share a region of an earlier order meet there.
                    possible &= ~equal.reshape(len(others), TREES, -1)[:, :before, :FIRST_DEPTH].all(2).any(1)
                    to = np.flatnonzero(possible)
                    if strongest and len(to) > 1:
                        to = to[np.argsort(-alike[to], kind="stable")]
                        to = to[np.unique(group[others[to]], return_index=True)[1]]
                    if len(to):
                        to = others[to]
                        found.append((tile[to], np.full(len(to), rep[i]), rep[to], size[to]))
            yield _pairs(found)

    return (tiles.join(sets.select("rep", "n_shingles", "signature"), "rep")
            .select("tile", "rep", "tree", "group", "minor", "asks", "answers", "n_shingles", "signature")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "tile long, a long, b long"))


def _confirmed(pairs: DataFrame, keyed: DataFrame, similarity: float, work: Workspace) -> DataFrame:
    """Links that join all sets joined by pairs with similar enough full sets: ``a``, ``b``.

    A text travels once to each tile in which it has pairs, not once for each pair.
    Pairs that a task has joined already are not compared.
    """
    percent = round(100 * similarity)

    def confirm(batches):
        for table in _whole_regions(batches):
            tile, rep = table.column(0).to_numpy().tolist(), table.column(1).to_numpy().tolist()
            sets = [s for _, texts in text_slices(table.select([1, 3]).to_batches()) for s in shingle_sets(texts)]
            place = {key: i for i, key in enumerate(zip(tile, rep))}
            begin = np.cumsum([0, *map(len, sets)])
            numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
            numbers = [numbers[start:end] for start, end in zip(begin[:-1], begin[1:])]
            own, root = np.zeros(begin[-1], bool), {key: key for key in rep}

            def root_of(key):
                while root[key] != key:
                    root[key] = key = root[root[key]]
                return key

            for i, others in enumerate(table.column(2).to_pylist()):
                own[numbers[i]] = True
                for other in others:
                    low, high = sorted((root_of(rep[i]), root_of(other)))
                    if low == high:
                        continue
                    theirs = numbers[place[tile[i], other]]
                    shared = int(np.count_nonzero(own[theirs]))
                    if 100 * shared >= percent * (len(numbers[i]) + len(theirs) - shared):
                        root[high] = low
                own[numbers[i]] = False
            joined = [key for key in root if root[key] != key]
            yield pa.RecordBatch.from_arrays([pa.array(joined, pa.int64()), pa.array([root_of(key) for key in joined], pa.int64())], ["a", "b"])

    ends = work.write(pairs.select("tile", F.col("a").alias("text_key"), F.col("b").alias("other"))
                      .union(pairs.select("tile", "b", F.lit(None).cast("long")))
                      .groupBy("tile", "text_key").agg(F.collect_list("other").alias("others")))
    texts = (keyed.select("key.text_key", "text").join(ends.select("text_key").distinct(), "text_key", "left_semi")
             .dropDuplicates(["text_key"]))
    return work.write(ends.join(texts, "text_key").select("tile", "text_key", "others", "text")
                      .repartition("tile").sortWithinPartitions("tile").mapInArrow(confirm, "a long, b long"))


def _linked(docs: DataFrame, identity: Column, text_col: str, similarity: float, work: Workspace) -> DataFrame:
    """Every row's ``id``, ``text_key``, ``n_shingles`` and ``root``, which linked texts share.

    ``root`` is null for texts without words.
    """
    text = F.col(text_col).cast("string")
    keyed = docs.select(F.struct(identity.alias("id"), F.xxhash64(text).alias("text_key")).alias("key"), text.alias("text"))
    sketches = work.write(_sketch(keyed))
    # The hash of one of its texts stands for a set: ids may be missing or repeated.
    sets = work.write(sketches.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("text_key").alias("rep"), F.max("text_key").alias("last"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")))
    first, neighbours = _neighbours(sets, work)
    links = _confirmed(work.write(_strongest_pairs(neighbours, sets, similarity)), keyed, similarity, work)
    roots = connected_components(links, work.write)
    for strongest in (True, False):
        tiles = work.write(_tiles(first, roots))
        pairs = work.write(_pairs_between(tiles, sets, similarity, strongest))
        if pairs.isEmpty():
            break
        bridges = _confirmed(pairs, keyed, similarity, work)
        if not bridges.isEmpty():
            roots = connected_components(roots.union(bridges), work.write)
    # Only texts that are not their own root need to look it up.
    shared = sets.join(roots, sets["rep"] == roots["node"], "left").select(
        "set_key", F.coalesce("root", "rep").alias("root"), "last").filter("root <> last")
    alone = F.when(F.col("set_key").isNotNull(), F.col("text_key"))
    return sketches.drop("signature").join(shared.drop("last"), "set_key", "left").select(
        "id", "text_key", "n_shingles", F.coalesce("root", alone).alias("root"))


def group_near_duplicates(docs: DataFrame, similarity: float = 0.75, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Documents are linked when their sets of five-word shingles (A to Z in lower
    case) have a Jaccard similarity of at least ``similarity``, and grouped when
    a chain of links joins them. A text of one to four words is one shingle.
    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id of the group) and ``kept`` (the document has that id).

    Equal sets are one set from the start. Candidates are sets that share the
    first minima in one of several signature orders. Crowded regions of an order
    are cut deeper until they are small, and the strongest links of each region are
    confirmed on full sets. Then the whole regions are searched, in tiles, for links
    between the groups so found; so no link is lost in a crowded region.

    Ids are integers; a null id counts as the largest. Texts without words, null
    ones too, are groups of their own. Rows without an id or under the same one
    are compared each by its own text. An empty table gives no rows.
    """
    with Workspace(docs.sparkSession) as work:
        identity = F.coalesce(F.col(id_col).cast("long"), F.lit(UNNAMED))
        rows = work.write(_linked(docs, identity, text_col, similarity, work))
        groups = rows.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("least"), F.max("id").alias("last"))
        component = F.coalesce("least", "id")
        return cut_lineage(rows.join(groups.filter("least < last").drop("last"), "root", "left").select(
            F.nullif("id", F.lit(UNNAMED)).alias("doc_id"), "n_shingles",
            F.nullif(component, F.lit(UNNAMED)).alias("component_id"), (component == F.col("id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.75, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with all its columns: that with the smallest id.

    A null id counts as the largest. Of rows that share both id and text, one stays.
    Rows without words all stay.
    """
    identity, text_key = F.col(id_col), F.xxhash64(F.col(text_col).cast("string"))
    with Workspace(docs.sparkSession) as work:
        rows = work.write(_linked(docs, identity, text_col, similarity, work)).filter("root IS NOT NULL")
        place = F.struct(F.isnull("id").alias("unnamed"), "id", "text_key")
        groups = rows.groupBy("root").agg(F.min(place).alias("first"), F.count("*").alias("rows")).filter("rows > 1")
        # What becomes of the rows under each id and text: most keys are not listed, and their rows stay.
        verdicts = cut_lineage(rows.join(groups, "root").groupBy("id", "text_key").agg(
            F.first(place == F.col("first")).alias("stays"), F.count("*").alias("rows")).filter("NOT stays OR rows > 1"))
    judged = docs.select(F.struct("*").alias("row"), identity.alias("id"), text_key.alias("text_key")).alias("docs").join(
        verdicts.alias("verdicts"), F.expr("docs.id <=> verdicts.id AND docs.text_key = verdicts.text_key"), "left")
    once = judged.filter("stays IS NULL").select("row.*")
    repeated = judged.filter("stays").select("row", "docs.id", "docs.text_key").dropDuplicates(["id", "text_key"])
    return once.union(repeated.select("row.*"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which near-duplicate group every document belongs to, and which one stands for it."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))
