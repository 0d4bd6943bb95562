"""Near-duplicate documents: Jaccard join on word shingles with Bayesian pruning.

1. Every text becomes its set of hashed five-word shingles and 100 MinHash
   values.  Texts with equal sets form one class; only its first document goes on.
2. Twenty-five bands of four values propose candidates.  A pair of likeness 0.8
   misses all of them with a chance of 2 in a million, and no bucket is capped.
3. Candidates are compared a few MinHash values at a time.  A pair is dropped
   once the posterior probability that its likeness reaches the threshold falls
   below the tolerance.
4. The rest is verified exactly on the shingles themselves: an index from
   shingles to documents counts what one document has in common with all others.

Buckets beyond ``BLOCK`` documents are cut into blocks that meet pairwise, so one
popular text is spread over many tasks.  Counting every link of ``n`` similar
texts takes comparisons in proportion to their square; the rows moved for it are
``n`` for each block they meet.  Survivors travel as lists of pairs, one row for
two home blocks of similar documents, never as one row per pair.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.components import connected_components
from repolens.session import run_dir
from repolens.sources.tables import read_table

WORD = re.compile(r"\w+")
WORDS, BANDS, ROWS = 5, 25, 4
N_HASHES = BANDS * ROWS
BLOCK = 4096  # documents of one bucket that a task compares at once
HOME_DOCUMENTS, HOME_SHINGLES = 2048, 1 << 19  # where a home block ends; a longer text has one of its own
SCHEMA = "doc_id long, set_key binary, signature binary, size int"


class WordHashes(dict):
    """64-bit hash of each word met so far; emptied at ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        return code


def shingles(text: str, hashes: WordHashes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of each run of ``words`` words, lower case, marks ignored.

    A shorter text is one shingle of all its words; one without words has none.
    """
    codes = np.fromiter(map(hashes.__getitem__, WORD.findall(text.lower())), dtype=np.uint64)
    if not len(codes):
        return codes
    n = min(words, len(codes))
    out = np.zeros(len(codes) - n + 1, np.uint64)
    for i in range(n):
        out = (out ^ (out >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(out)]
    return np.unique(out ^ (out >> np.uint64(32)))


def _multipliers() -> np.ndarray:
    rng = np.random.default_rng(2718)
    return rng.integers(1, 1 << 32, N_HASHES, dtype=np.uint64).astype(np.uint32) | np.uint32(1)


MULTIPLIERS = _multipliers()


def signature(found: np.ndarray) -> bytes:
    """100 MinHash values of a shingle set, each kept to 16 bits."""
    mixed = (found ^ (found >> np.uint64(32))).astype(np.uint32)
    mins = np.min([np.multiply.outer(MULTIPLIERS, mixed[i:i + 2048]).min(1) for i in range(0, len(mixed), 2048)], axis=0)
    return (mins * np.uint32(0x9E3779B1) >> np.uint32(16)).astype("<u2").tobytes()


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            found = shingles(text or "", hashes)
            if len(found):
                rows.append((doc_id, xxhash.xxh3_128_digest(found.tobytes()), signature(found), len(found)))
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary()),
             pa.array(columns[3], pa.int32())], ["doc_id", "set_key", "signature", "size"])


def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the home blocks of a partition; a block is full at a number of documents or of shingles."""
    number = documents = held = 0
    for batch in batches:
        homes = []
        for size in batch["size"].to_pylist():
            if documents and (documents == HOME_DOCUMENTS or held + size > HOME_SHINGLES):
                number, documents, held = number + 1, 0, 0
            documents, held = documents + 1, held + size
            homes.append(number)
        partition = batch["partition"].to_numpy().astype(np.int64) << 32
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copies"], batch["signature"],
                                          pa.array(partition + np.array(homes, np.int64))],
                                         ["doc_id", "copies", "signature", "home"])


def least_matches(threshold: float, tolerance: float, step: int = 10) -> dict[int, int]:
    """Fewest equal values after 10, 20, ... comparisons for a pair to stay.

    With a uniform prior the likeness after ``m`` matches in ``n`` values has a
    Beta(m + 1, n - m + 1) posterior, whose tail above the threshold is the
    binomial sum of up to ``m`` successes in ``n + 1`` tries.
    """
    def reaches(m: int, n: int) -> float:
        return sum(math.comb(n + 1, i) * threshold**i * (1 - threshold)**(n + 1 - i) for i in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= tolerance) for n in range(step, N_HASHES + 1, step)}


def runs(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the total length."""
    change = np.zeros(len(keys[0]), bool)
    for k in keys:
        change[1:] |= k[1:] != k[:-1]
    return np.concatenate([[0], np.flatnonzero(change), [len(change)]]) if len(change) else np.zeros(1, np.int64)


def by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no table splits a run of equal keys."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not len(table):
            continue
        last = len(table) - 1
        same = np.logical_and.reduce([np.asarray(table[k]) == table[k][last].as_py() for k in keys])
        start = len(table) - int(np.argmin(same[::-1])) if not same.all() else 0
        if start:
            yield table.slice(0, start)
        held = table.slice(start)
    if held is not None and len(held):
        yield held


def pairs_within(starts: np.ndarray, most: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs ``i < j`` inside each run, in portions of bounded size."""
    ends = np.repeat(starts[1:], np.diff(starts))
    counts = ends - np.arange(len(ends)) - 1
    total, first = np.cumsum(counts), 0
    while first < len(counts):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + most, side="right")))
        n = counts[first:last]
        i = np.repeat(np.arange(first, last), n)
        yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(n) - n, n)
        first = last


def prune(threshold: float, tolerance: float):
    """Compare the documents of each bucket block; return partners grouped by pairs of home blocks."""
    needed = least_matches(threshold, tolerance)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_group(batches, ["band", "bucket", "cell"]):
            band, bucket, cell, side, doc, home = (table[c].to_numpy() for c in
                                                   ("band", "bucket", "cell", "side", "doc_id", "home"))
            values = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u2").reshape(len(table), N_HASHES)
            bands = values.view("<u8").reshape(len(table), BANDS)
            diagonal = table["diagonal"].to_numpy(zero_copy_only=False)
            for i, j in pairs_within(runs(band, bucket, cell)):
                keep = diagonal[i] | (side[i] != side[j])
                i, j = i[keep], j[keep]
                equal, seen = np.zeros(len(i), np.int64), 0
                for n, least in needed.items():
                    equal += (values[i, seen:n] == values[j, seen:n]).sum(1)
                    keep, seen = equal >= least, n
                    i, j, equal = i[keep], j[keep], equal[keep]
                # a pair that meets in several bands counts in the first of them
                first = (bands[i] == bands[j]).argmax(1) == band[i] if len(i) else np.zeros(0, bool)
                i, j = i[first], j[first]
                if len(i):
                    swap = (home[i] > home[j]) | ((home[i] == home[j]) & (doc[i] > doc[j]))
                    i, j = np.where(swap, j, i), np.where(swap, i, j)
                    order = np.lexsort((home[j], home[i]))
                    i, j = i[order], j[order]
                    cut = runs(home[i], home[j])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(home[i][cut[:-1]]), pa.array(home[j][cut[:-1]]),
                         *(pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.array(doc[k])) for k in (i, j))],
                        ["low", "high", "left", "right"])

    return compare


class SharedShingles:
    """An index from each shingle to the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.ends = np.cumsum(self.sizes)
        _, self.codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self.codes, kind="stable")]
        self.counts = np.bincount(self.codes)
        self.starts = np.cumsum(self.counts) - self.counts

    def common(self, i: int) -> np.ndarray:
        """Number of shingles that set ``i`` shares with each set."""
        own = self.codes[self.ends[i] - self.sizes[i]:self.ends[i]]
        n = self.counts[own]
        places = np.repeat(self.starts[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(self.holders[places], minlength=len(self.sizes))


def verify(threshold: float):
    """Count exact links inside each pair of home blocks and connect each linked document to a lower one."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for table in by_group(batches, ["low", "high"]):
            cut = runs(table["low"].to_numpy(), table["high"].to_numpy())
            for a, b in zip(cut[:-1], cut[1:]):
                part = table.slice(a, b - a)
                pairs = part.filter(pc.is_null(part["doc_id"]))
                part = part.filter(pc.is_valid(part["doc_id"]))
                ids, rows = np.unique(part["doc_id"].to_numpy(), return_index=True)
                part = part.take(rows)
                shared = SharedShingles([shingles(t or "", hashes) for t in part["text"].to_pylist()])
                left, right = (np.searchsorted(ids, pc.list_flatten(pairs[side]).to_numpy()) for side in ("left", "right"))
                order = np.argsort(left, kind="stable")
                left, right = left[order], right[order]
                copies, links, label = part["copies"].to_numpy(), np.zeros(len(ids), np.int64), np.arange(len(ids))
                bounds = runs(left)
                for start, end in zip(bounds[:-1], bounds[1:]):
                    i, partners = left[start], right[start:end]
                    common = shared.common(i)[partners]
                    partners = partners[common >= threshold * (shared.sizes[i] + shared.sizes[partners] - common)]
                    if len(partners):
                        links[i] += copies[partners].sum()
                        links[partners] += copies[i]
                        met = np.unique(label[np.append(partners, i)])
                        if len(met) > 1:
                            label[np.isin(label, met)] = met[0]
                linked = np.flatnonzero(links)
                if len(linked):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[linked]), pa.array(ids[label[linked]]), pa.array(links[linked])], ["src", "dst", "links"])

    return check


def near_duplicates(documents: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """Class and number of near copies of each document.

    ``documents`` has unique integer ``doc_id`` values and ``text``; other
    columns are ignored.  Returns a row per document: ``doc_id``, ``class_id``
    (smallest id that chains of links reach) and ``n_links`` (other
    documents whose shingle sets have a Jaccard likeness of at least
    ``threshold``).  Null, empty and wordless texts have no links.  A row that
    is there twice gets two equal rows, each counting the other as a link; a
    null id gets no class.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "near")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(sketch, SCHEMA).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")

    first = sketches.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    heads = first.join(sketches.dropDuplicates(["doc_id", "set_key"]), ["doc_id", "set_key"])
    heads.select("doc_id", "copies", "signature", "size").write.parquet(f"{folder}/heads")
    heads = spark.read.parquet(f"{folder}/heads")

    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.conv(F.hex(
        F.substring("signature", b * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    placed = heads.select("doc_id", F.posexplode(bands).alias("band", "bucket"))
    crowds = placed.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("crowd")).filter("crowd > 1")
    placed.join(crowds, ["band", "bucket"]).write.parquet(f"{folder}/crowded")
    crowded = spark.read.parquet(f"{folder}/crowded")

    # documents live beside those of their most crowded bucket, so home blocks hold likely partners
    busiest = crowded.groupBy("doc_id").agg(F.max(F.struct("crowd", "band", "bucket")).alias("busiest"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    heads.join(busiest, "doc_id").repartitionByRange(ranges, "busiest", "doc_id").sortWithinPartitions("busiest", "doc_id") \
        .select("doc_id", "copies", "signature", "size", F.spark_partition_id().alias("partition")) \
        .mapInArrow(settle, "doc_id long, copies long, signature binary, home long").write.parquet(f"{folder}/homes")
    homes = spark.read.parquet(f"{folder}/homes")

    cells = F.ceil(F.col("crowd") / BLOCK).cast("int")
    members = crowded \
        .withColumn("side", F.pmod(F.xxhash64("doc_id"), cells).cast("int")) \
        .select("*", F.explode(F.sequence(F.lit(0), cells - 1)).alias("other")) \
        .select("band", "bucket", "doc_id", "side", (F.col("side") == F.col("other")).alias("diagonal"),
                (F.least("side", "other") * cells + F.greatest("side", "other")).alias("cell"))
    candidates = members.join(homes.select("doc_id", "signature", "home"), "doc_id") \
        .repartition("band", "bucket", "cell").sortWithinPartitions("band", "bucket", "cell") \
        .mapInArrow(prune(threshold, tolerance), "low long, high long, left array<long>, right array<long>")
    candidates.write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")

    everyone = F.array_distinct(F.flatten(F.collect_list(F.concat("left", "right"))))
    met = candidates.groupBy("low", "high").agg(everyone.alias("docs")).select("low", "high", F.explode("docs").alias("doc_id"))
    links = met.join(heads.select("doc_id", "copies"), "doc_id").join(texts, "doc_id") \
        .unionByName(candidates, allowMissingColumns=True) \
        .repartition("low", "high").sortWithinPartitions("low", "high") \
        .mapInArrow(verify(threshold), "src long, dst long, links long")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = connected_components(heads.select(F.col("doc_id").alias("id")), links.select("src", "dst"))
    counts = links.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    heads = first.withColumnRenamed("doc_id", "id").join(groups, "id").join(counts, "id", "left")
    classed = sketches.select("doc_id", "set_key").join(heads, "set_key") \
        .select("doc_id", F.col("label").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")) \
        .dropDuplicates(["doc_id"])
    return texts.select("doc_id").join(classed, "doc_id", "left") \
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def near_copies(spark, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: five-word shingles, likeness of 0.8 or more."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
