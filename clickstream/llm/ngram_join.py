"""Exact Jaccard self-join of documents on word shingles, by prefixes under several orders.

Two sets that are similar enough share one of their first few elements, whatever
common order the elements are put in. With rare shingles first, almost every
document's first elements are its own alone, and it is out at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstream.llm.components import components_of_similar
from clickstream.llm.hashing import hashed_words, mix, shingle_hashes
from clickstream.llm.storage import stored

#: Shingles counted by one task at a time.
GROUP_SHINGLES = 2_000_000
#: A shingle in one of so many documents is common. Common shingles are last in
#: every order and aren't gathered to be counted. There are at most so many
#: times the mean number of shingles in a document.
COMMON = 200
#: The other orders differ from the first among shingles that are equally rare.
ORDERS = 3
#: Bits of a rank below those that tell how rare a shingle is.
_RARITY = np.uint64(57)
#: See ``components_of_similar``.
GROWTH = 16
#: Words of 64 bits that sum up a set for a first comparison.
BIT_WORDS = 4


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each row."""
    for _, words, bounds in hashed_words(column):
        shingles, ends = shingle_hashes(words, bounds, width)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield np.unique(shingles[a:b])


def _set_key(shingles: np.ndarray) -> int:
    """A hash of a set."""
    return int(mix(mix(shingles).sum(keepdims=True) ^ shingles.sum(keepdims=True)).view(np.int64)[0])


def _summaries(texts: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, set_key``, and on some rows the shingles frequent near them.

    A shingle that one in ``COMMON`` documents has is that frequent in one of
    the batches at least, so none is missed.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(_shingle_sets(batch.column("text"), width))
            together = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            least = max(2, len(sets) // COMMON)
            # Most places are hit too seldom to hold a frequent shingle.
            places = (together & np.uint64((1 << 22) - 1)).astype(np.int64)
            often = together[np.bincount(places, minlength=1 << 22)[places] >= least]
            values, counts = np.unique(often, return_counts=True)
            values, counts = values[counts >= least], counts[counts >= least]
            ends = np.full(len(sets) + 1, len(values), np.int32)
            ends[:1] = 0
            frequent = pa.StructArray.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_key(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), frequent)], names=["doc_id", "n_shingles", "set_key", "frequent"])

    return stored(texts.mapInArrow(
        summarise, "doc_id long, n_shingles long, set_key long, frequent array<struct<shingle:bigint,n:bigint>>"), "shingle-sets")


def _packed(part: np.ndarray, owners: np.ndarray, shingles: np.ndarray) -> pa.RecordBatch:
    """One row ``part, owners, counts, shingles`` for each part.

    ``counts[i]`` of its shingles belong to the set ``owners[i]``. The given
    shingles of a set are next to each other.
    """
    order = np.argsort(part, kind="stable")
    part, owners, shingles = part[order], owners[order], shingles[order]
    opens = np.ones(len(part), bool)
    opens[1:] = part[1:] != part[:-1]
    starts = np.append(np.flatnonzero(opens), len(part))
    opens[1:] |= owners[1:] != owners[:-1]
    heads = np.append(np.flatnonzero(opens), len(part))
    bounds = pa.array(np.searchsorted(heads, starts).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[starts[:-1]]), pa.ListArray.from_arrays(bounds, pa.array(owners[heads[:-1]])),
         pa.ListArray.from_arrays(bounds, pa.array(np.diff(heads).astype(np.int32))),
         pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(shingles.view(np.int64)))], names=["part", "owners", "counts", "shingles"])


PACKED = "part long, owners array<long>, counts array<int>, shingles array<long>"


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(table.column(c).combine_chunks().flatten().to_numpy() for c in ("owners", "counts", "shingles"))


def _dealt(texts: DataFrame, width: int, common: np.ndarray, groups: int) -> DataFrame:
    """Every set once for each batch, its shingles dealt over groups by value. Parts below 0 hold common shingles."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            sets = {_set_key(s): s for s in _shingle_sets(batch.column("text"), width) if len(s)}
            if not sets:
                continue
            owners, shingles = np.array(list(sets), np.int64), np.concatenate(list(sets.values()))
            part = ((shingles >> np.uint64(20)) % np.uint64(groups)).astype(np.int64)
            part[np.isin(shingles, common)] = -1 - (owners[0] + number) % groups
            yield _packed(part, np.repeat(owners, [len(s) for s in sets.values()]), shingles)

    return texts.select("text").mapInArrow(deal, PACKED)


def _ranks(shingles: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Numbers that put rare shingles first; ``n`` sets have each. Half powers of two count as equally rare."""
    rarity = np.minimum(2 * np.log2(n), 63).astype(np.uint64)
    return (rarity << _RARITY) | (shingles >> (np.uint64(64) - _RARITY))


def _shared_shingles(table: pa.Table, common: np.ndarray, common_n: np.ndarray, groups: int) -> pa.Table:
    """What each set of a group shares with others, as ranks, dealt over groups by set."""
    owners, counts, shingles = _unpacked(table)
    shingles = shingles.view(np.uint64)
    # A set may come from several batches.
    once = np.zeros(len(owners), bool)
    once[np.unique(owners, return_index=True)[1]] = True
    shingles = shingles[np.repeat(once, counts)]
    owners = np.repeat(owners[once], counts[once])
    if table.column("part")[0].as_py() < 0:
        n = common_n[np.searchsorted(common, shingles)]
    else:
        order = np.argsort(shingles)
        shingles, owners = shingles[order], owners[order]
        heads = np.flatnonzero(np.diff(shingles, prepend=shingles[:1] - np.uint64(1)))
        n = np.diff(heads, append=len(shingles))
        n = np.repeat(n, n)
        shingles, owners, n = shingles[n > 1], owners[n > 1], n[n > 1]
    order = np.argsort(owners, kind="stable")
    part = (mix(owners.view(np.uint64)) % np.uint64(groups)).astype(np.int64)
    return pa.Table.from_batches([_packed(part[order], owners[order], _ranks(shingles, n)[order])])


def _gathered(table: pa.Table) -> pa.Table:
    """``set_key, shingles``: a group's sets, each in one row and without repeats."""
    owners, counts, ranks = _unpacked(table)
    owners = np.repeat(owners, counts)
    order = np.lexsort((ranks, owners))
    owners, ranks = owners[order], ranks[order]
    # Common shingles of a set come once from each batch that has it.
    new = np.ones(len(owners), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (ranks[1:] != ranks[:-1])
    owners, ranks = owners[new], ranks[new]
    heads = np.flatnonzero(np.diff(owners, prepend=owners[:1] - 1))
    lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(owners)).astype(np.int32)), pa.array(ranks))
    return pa.Table.from_arrays([pa.array(owners[heads]), lists], names=["set_key", "shingles"])


def _reordered(ranks: np.ndarray, k: int) -> np.ndarray:
    """Order ``k``: as before, but for another order among equally rare shingles."""
    ranks = ranks.view(np.uint64)
    return ((ranks >> _RARITY << _RARITY) | (mix(ranks + np.uint64(k)) >> (np.uint64(64) - _RARITY))).view(np.int64)


def _first_elements(sets: DataFrame, percent: int) -> DataFrame:
    """Add ``first_0``, ``first_1``, ...: the elements of which similar sets share one, under each order.

    ``bits`` tell for each residue whether an odd number of elements has it. Two
    sets differ in at least as many elements as their ``bits`` do in places.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            firsts: list[list[np.ndarray]] = [[] for _ in range(ORDERS)]
            bits = []
            for n, ranks in zip(batch.column("n_shingles").to_pylist(), batch.column("shingles")):
                ranks = ranks.values.to_numpy()
                odd = np.bincount(ranks & (64 * BIT_WORDS - 1), minlength=64 * BIT_WORDS) & 1
                bits.append(np.packbits(odd.astype(bool)).view(np.int64))
                most = len(ranks) - -(-percent * n // 100) + 1
                for k, first in enumerate(firsts):
                    key = ranks if not k else _reordered(ranks, k)
                    first.append(ranks[np.argpartition(key, most - 1)[:most]] if most < len(ranks) else ranks)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(f, pa.list_(pa.int64())) for f in [bits, *firsts]]],
                names=[*batch.schema.names, "bits", *[f"first_{k}" for k in range(ORDERS)]])

    extra = ", ".join(f"first_{k} array<long>" for k in range(ORDERS))
    return sets.mapInArrow(choose, f"node long, n_shingles long, shingles array<long>, bits array<long>, {extra}")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The candidate pairs ``a, b`` that pass every order and then the exact check."""
    def side(name: str) -> DataFrame:
        return sets.select(*[F.col(c).alias(name if c == "node" else f"{name}_{c}") for c in sets.columns])

    both = pairs.join(side("b"), "b").join(side("a"), "a")
    for k in range(1, ORDERS):
        both = both.where(F.arrays_overlap(f"a_first_{k}", f"b_first_{k}"))
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return both.where(100 * shared >= percent * (F.col("a_n_shingles") + F.col("b_n_shingles") - shared)).select("a", "b")


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` of the sets that are linked with others.

    Sets with few shingles of their own come first among those they are held against.
    """
    lists = sets.select(F.explode("first_0").alias("element"), "node", "n_shingles", (F.col("n_shingles") - F.size("shingles")).alias("own"),
                        *[F.get("bits", F.lit(k)).alias(f"bits_{k}") for k in range(BIT_WORDS)])

    def possible(x: str, y: str) -> Column:
        """Neither the sizes nor the bits show that too many shingles differ."""
        a, b = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
        differ = F.col(f"{x}.own") + F.col(f"{y}.own")
        for k in range(BIT_WORDS):
            differ += F.bit_count(F.col(f"{x}.bits_{k}").bitwiseXOR(F.col(f"{y}.bits_{k}")))
        return (percent * F.greatest(a, b) <= 100 * F.least(a, b)) & ((100 + percent) * differ <= (100 - percent) * (a + b))

    return components_of_similar(lists, ["own"], lambda pairs: _similar(pairs, sets, percent), possible, GROWTH)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Connect documents whose sets of word shingles have a Jaccard similarity of ``percent``.

    Words are separated by ASCII white space; the case of ASCII letters doesn't
    matter. A text with fewer than ``width`` words has its whole sequence as
    its only shingle.

    Takes ``doc_id, text``; other columns don't matter. Returns one row per row:
    ``doc_id, n_shingles, component_id``, the smallest ``doc_id`` that can be
    reached over similar documents. Texts that are null or have no words are
    linked with nothing. Repeated rows are copies of one document.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    summaries = _summaries(texts, width)
    documents, shingles = summaries.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    frequent = summaries.select(F.explode("frequent").alias("f")).groupBy("f.shingle").agg(F.sum("f.n").alias("n")) \
        .where(F.col("n") * COMMON >= max(documents, 10 * COMMON))
    rows = frequent.toArrow()
    order = np.argsort(rows.column("shingle").to_numpy().view(np.uint64))
    common, common_n = rows.column("shingle").to_numpy().view(np.uint64)[order], rows.column("n").to_numpy()[order]
    groups = max(1, -(-shingles // GROUP_SHINGLES))
    shared = _dealt(texts, width, common, groups).groupBy("part").applyInArrow(
        lambda table: _shared_shingles(table, common, common_n, groups), PACKED)
    distinct = summaries.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"))
    gathered = shared.groupBy("part").applyInArrow(_gathered, "set_key long, shingles array<long>")
    # The others have too many shingles of their own.
    possible = gathered.join(distinct, "set_key").where(100 * F.size("shingles") >= percent * F.col("n_shingles"))
    sets = stored(_first_elements(possible.select("node", "n_shingles", "shingles"), percent), "shared-shingles")
    components = distinct.select("set_key", "node").join(_links(sets, percent), "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    joined = summaries.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key")).where("set_key IS NOT NULL") \
        .join(components, "set_key").select("doc_id", "n_shingles", F.col("component").alias("component_id"))
    return joined.union(summaries.where("n_shingles = 0").select("doc_id", "n_shingles", "doc_id"))
