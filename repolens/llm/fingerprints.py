"""Document fingerprints from chains of content words behind common words (SpotSigs).

Common words ("the", "is", ...) are dense in prose and rare in menus and
banners, so chains of the content words that follow them describe the prose of
a page.  A fingerprint is the set of those chains, hashed.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.ordering import id_bounds, range_of
from repolens.sources.tables import read_table

WORD = re.compile(r"\w+")
#: Common words of English, German, French and Spanish.
ANCHORS = frozenset("""
a an and are as at be been but by can did do does for from had has have he her his if in into is it its not of on or
our she so that the their there these they this to was we were what which who will with would you your
als am auf aus bei bin das dass dem den der des die ein eine einem einen einer es für hat ich ihr im ist mit nach nicht
noch nur oder sich sie sind über um und uns vom von vor war wenn werden wie wird wir zu zum zur
au aux avec ce ces cette dans de du elle en est et eux il ils je la le les leur lui mais ne nous ou où par pas plus
pour qu que qui sa se ses son sont sur un une vous
al con como cuando del el ella ellos era esta este está fue ha hay las lo los más me mi muy no nos para pero por sin su
sus también te todo una uno y ya
""".split())
CHAIN = 3
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


class WordCodes(dict):
    """64-bit code of each word met so far, odd for anchors; emptied at ``most`` words."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = code = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) & ~1 | (word in ANCHORS)
        return code


def signatures(text: str, codes: WordCodes) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the chains of up to three content words behind each anchor.

    A text without an anchor that content follows uses every word as an anchor;
    one without any word hashes its characters; an empty text has none.
    """
    words = np.fromiter(map(codes.__getitem__, WORD.findall(text.lower())), dtype=np.uint64)
    if not len(words):
        return np.array([xxhash.xxh32_intdigest(text.encode("utf-8", "replace"))] if text else [], dtype=np.uint32)
    anchor = (words & np.uint64(1)).astype(bool)
    content = words[~anchor]
    behind = np.cumsum(~anchor)[anchor]
    heads = words[anchor][behind < len(content)]
    behind = behind[behind < len(content)]
    if not len(behind):
        content, heads, behind = words, words, np.arange(len(words))
    padded = np.append(content, np.zeros(CHAIN, np.uint64))
    chain = heads * MIX[0]
    for i in range(CHAIN):
        chain = (chain ^ (chain >> np.uint64(29))) * MIX[i + 1] + padded[behind + i]
    chain ^= chain >> np.uint64(32)
    return np.unique((chain * MIX[0] >> np.uint64(32)).astype(np.uint32))


def encode(found: np.ndarray) -> str:
    return base64.b64encode(found.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 0 when their sizes alone keep it under ``least``."""
    small, large = sorted((len(a), len(b)))
    if not large:
        return 1.0
    if small < least * large or not small:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / (small + large - common)


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])


def edited_text(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of another (or all of it)."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with the row after it in the same range; the row that closes a range is only read."""
    codes, held = WordCodes(), None
    for batch in batches:
        rows = []
        for part, closing, doc_id, text in zip(*(batch[c].to_pylist() for c in ("part", "closing", "doc_id", "text"))):
            found = signatures(text, codes)
            if held and held[0] == part:
                _, before, whole, own = held
                edited = edited_text(whole, text)
                other = signatures(edited, codes)
                rows.append((before, len(whole), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                             encode(own), encode(other), likeness(own, other), likeness(own, found)))
            held = None if closing else (part, doc_id, text, found)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                          zip(zip(*rows) if rows else [[]] * len(RESULT), RESULT)], schema=RESULT)


def fingerprint_neighbours(documents: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every text, its edited form, and compare both with the next text by descending id.

    ``documents`` has unique ``doc_id`` values and ``text`` (null counts as
    empty).  Ids are cut into even ranges; the first document of each range is
    also sent to the range before it, so neighbours meet without a global sort.
    """
    spark = documents.sparkSession
    parts = parts or 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = id_bounds(documents, parts)
    ids = documents.select("doc_id", range_of(bounds).alias("part"))
    tops = sorted((r["part"], r["top"]) for r in ids.groupBy("part").agg(F.max("doc_id").alias("top")).collect())
    # the range above reads the top document of the range below; the lowest range reads the topmost document
    closes = {tops[i - 1][1]: tops[i][0] for i in range(len(tops))}
    extra = F.lit(None).cast("int")
    if closes:
        extra = F.element_at(F.create_map(*[F.lit(x).cast(t) for k, v in closes.items()
                                            for x, t in ((k, "long"), (v, "int"))]), F.col("doc_id"))
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), range_of(bounds).alias("own"),
                            F.try_element_at(F.array(extra), F.lit(1)).alias("other"))
    placed = rows.select("doc_id", "text", F.explode(F.filter(F.array(
        F.struct(F.col("own").alias("part"), F.lit(False).alias("closing")),
        F.struct(F.col("other").alias("part"), F.lit(True).alias("closing"))), lambda s: s["part"].isNotNull())).alias("at"))
    ordered = placed.select("at.part", "at.closing", "doc_id", "text").repartition(parts, "part") \
        .sortWithinPartitions("part", "closing", F.desc("doc_id"))
    return ordered.mapInArrow(compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                                  "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return fingerprint_neighbours(read_table(spark, base_dir, "documents"))
