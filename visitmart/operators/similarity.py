"""Approximate nearest-neighbour search over each key's set of members, by Jaccard similarity.

Candidates come from MinHash LSH bands (Broder 1997; Indyk and Motwani 1998), pass a bitmap filter with no false
negatives (Sandes et al. 2017), and are then verified exactly. Each set is stored as one array, whose length is
bounded by the number of distinct members (e.g. the product catalogue size), however many rows the key has.

Each set is dictionary-encoded, shuffled once per band and compared within its bucket. A bucket emits only the top
neighbours of each set, so the shuffle size scales with the number of keys rather than the number of pairs.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from visitmart.frames import create_empty_df
from visitmart.operators.buckets import PAIR_SCHEMA, best_pairs
from visitmart.operators.joins import Lookup
from visitmart.operators.ranking import top_n_per_key
from visitmart.operators.sequences import with_prefix_sum
from visitmart.sources import files
from visitmart.workspace import materialize, scratch_dir

# False negative rate for a pair exactly at the threshold. More similar pairs are missed far less often.
MISS_RATE = 0.01
BAND_HASHES = 4
# Each round (``turn``) searches one tranche in this many bands. A key stops once a round leaves it enough neighbours.
BANDS_PER_ROUND = 128
# Cumulative fraction of the population searched at each early-stopping point.
TRANCHE_ENDS = (2**-20, 2**-15, 2**-10, 2**-5, 1.0)
# These bands run first. Their matches provide the bounds used to prune pairs in the remaining bands.
LEADING_BANDS = 8
# Hot buckets, those with more sets than this, are split into tiles that run in separate tasks.
TILE_SETS = 20_000
TASK_ENTRIES = 250_000

_TRANCHE_HASH_BUCKETS = 2**40
# Bucket sizes are estimated by sampling one set in this many. The estimate only affects partitioning.
_SAMPLE_STEP = 64
# Sentinels: ``last_turn`` of a candidate-only entry, ``last_turn`` of a full search, ``turn`` of a query-only entry.
_NO_TURN = -1
_EVERY_TURN = 2**31 - 2
_NEVER = 2**31 - 1


def similar_sets(
    df: DataFrame,
    key: str,
    member: str,
    min_jaccard: float,
    partners: int,
    min_size: int = 1,
    band_hashes: int = BAND_HASHES,
) -> DataFrame:
    """Return up to ``partners`` neighbours per key: ``key``, ``other`` and the exact ``shared`` count and ``jaccard``.

    Keys with enough exact duplicates use those as neighbours and skip the search; only the first few remain candidates.
    Other keys search the population in fixed random tranches of increasing size and stop once they have enough
    neighbours. A key with many similar keys stops after a small tranche, which avoids comparing all pairs in large
    near-duplicate clusters, while a key with few searches the whole population. Dissimilar keys never affect a result.

    ``band_hashes`` affects cost but not recall: each extra hash makes random collisions about ten times rarer and
    doubles the number of bands. The number of digits in the population size minus two suits most data.
    """
    with scratch_dir(df.sparkSession) as tmp_dir:
        sets = materialize(
            _collect_sets(df, key, member).filter(col("size") >= min_size),
            f"{tmp_dir}/sets",
        )
        representatives = materialize(
            top_n_per_key(sets, ["members"], ["key"], partners + 1),
            f"{tmp_dir}/delegates",
        )
        groups = representatives.groupBy("members").agg(
            sort_array(collect_list("key")).alias("copies")
        )
        dupes = Lookup.measure(
            materialize(groups.filter(size("copies") > partners), f"{tmp_dir}/crowds"),
            "members",
        )

        population = dupes.join(representatives, "left").select(
            "key", "members", isnull("copies").alias("seeks")
        )
        encoded = _encode_sets(population, tmp_dir)
        matches = _SimilaritySearch(encoded, min_jaccard, partners, tmp_dir).run(
            band_hashes
        )
        key_lookup = encoded.select("number", "key")
        key_pairs = matches.join(key_lookup, "number").join(
            key_lookup.toDF("other", "other_key"), "other"
        )
        key_pairs = key_pairs.select(
            "key", col("other_key").alias("other"), "shared", "jaccard"
        )
        duplicate_key = explode(
            F.slice(array_except("copies", array("key")), 1, partners)
        )
        return materialize(
            key_pairs.union(
                dupes.join(sets).select("key", duplicate_key, "size", lit(1.0))
            )
        )


def _collect_sets(df: DataFrame, key: str, member: str) -> DataFrame:
    """Return one row per ``key`` with its sorted distinct ``members`` and their count as ``size``."""
    sets = df.groupBy(col(key).alias("key")).agg(
        sort_array(collect_set(member)).alias("members")
    )
    return sets.withColumn("size", size("members"))


def _encode_sets(sets: DataFrame, tmp_dir: str) -> DataFrame:
    """Encode each key as an order-preserving ID (``number``) and its members as ``codes`` and ``hashes``."""
    exploded = sets.select("key", "seeks", explode("members").alias("member"))
    blocks = (
        exploded.select("member")
        .distinct()
        .withColumn("block", pmod(F.hash("member"), lit(1024)))
    )
    members = materialize(blocks, f"{tmp_dir}/members")
    code = col("total_before").cast("short" if members.count() <= 2**15 else "long")
    codes = with_prefix_sum(members, [], ["block"], ["member"], lit(1)).select(
        "member", code.alias("code")
    )
    exploded = Lookup.measure(materialize(codes, f"{tmp_dir}/codes"), "member").join(
        exploded
    )
    aggs = sort_array(collect_list("code")).alias("codes"), collect_list(
        xxhash64("member")
    ).alias("hashes")
    sorted_sets = exploded.groupBy("key", "seeks").agg(*aggs).orderBy("key")
    encoded = sorted_sets.withColumns(
        {"number": monotonically_increasing_id(), "tranche": _tranche()}
    )
    return materialize(encoded, f"{tmp_dir}/coded")


def _tranche() -> Column:
    """Return the tranche index of ``key``, derived from its hash."""
    hash_fraction = (
        pmod(xxhash64("key"), lit(_TRANCHE_HASH_BUCKETS)) / _TRANCHE_HASH_BUCKETS
    )
    return sum((hash_fraction >= end).cast("int") for end in TRANCHE_ENDS)


def _make_band_hasher(permutations: np.ndarray):
    """Build a UDF that maps an array of member hashes to one LSH bucket per band (row of ``permutations``)."""

    @arrow_udf("array<bigint>")
    def band_buckets(sets: pa.Array) -> pa.Array:
        hashes = sets.flatten().to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        buckets = [
            sum(np.minimum.reduceat(hashes * factor, starts) for factor in band)
            for band in permutations
        ]
        return pa.array(
            list(np.column_stack(buckets).view(np.int64)), pa.list_(pa.int64())
        )

    return band_buckets


@dataclass(frozen=True)
class _SimilaritySearch:
    """Neighbour search for each query set (flagged by ``seeks``). Each step updates the accumulated ``matches``."""

    sets: DataFrame
    min_jaccard: float
    partners: int
    folder: str

    def run(self, band_hashes: int) -> DataFrame:
        """Search the bands in bounded batches. Except for hot buckets, one shuffle covers all tranches."""
        bands = math.ceil(
            math.log(MISS_RATE) / math.log1p(-min(self.min_jaccard**band_hashes, 0.5))
        )
        # Multiplying by an odd number permutes the 64-bit hashes.
        factors = np.random.default_rng(0).integers(
            2**64, size=(bands, band_hashes), dtype=np.uint64
        ) | np.uint64(1)
        boundaries = sorted(
            {*range(0, bands, BANDS_PER_ROUND), min(LEADING_BANDS, bands), bands}
        )
        num_sets = self.sets.count()
        matches = create_empty_df(
            self.sets.sparkSession,
            StructType.fromDDL(f"{PAIR_SCHEMA}, last_turn int, rank int"),
        )
        for start, end in pairwise(boundaries):
            buckets = _make_band_hasher(factors[start:end])("hashes")
            round_id = col("tranche") * bands + start // BANDS_PER_ROUND
            sets = self.sets.select(
                "number", "seeks", "codes", "hashes", round_id.alias("turn")
            )
            entries = self._entries(sets, buckets, matches)
            hot_buckets = self._crowded(buckets) if num_sets > TILE_SETS else None
            if hot_buckets:
                entries = (
                    hot_buckets.join(entries, "left")
                    .filter(isnull("count"))
                    .drop("count")
                )
            matches = self._extended(matches, entries, num_sets * (end - start))
            if hot_buckets:
                hot_sets = hot_buckets.join(
                    sets.select("number", explode(buckets).alias("bucket"))
                )
                hot_sets = hot_sets.groupBy("number").agg(
                    collect_list("bucket").alias("buckets")
                )
                matches = self._extended_by_tiles(
                    matches, self._stored(sets.drop("hashes").join(hot_sets, "number"))
                )
        return matches.filter(col("rank") <= self.partners)

    def _crowded(self, buckets: Column) -> Lookup | None:
        """Return a lookup of the buckets estimated to be too large for one task, or None if there are none."""
        sample = self.sets.filter(F.hash("key") % _SAMPLE_STEP == 0).select(
            explode(buckets).alias("bucket")
        )
        hot_buckets = self._stored(
            sample.groupBy("bucket")
            .count()
            .filter(col("count") * _SAMPLE_STEP > TILE_SETS)
        )
        return None if hot_buckets.isEmpty() else Lookup.measure(hot_buckets, "bucket")

    def _entries(
        self, sets: DataFrame, buckets: Column, matches: DataFrame
    ) -> DataFrame:
        """Return one row per set and bucket, with the set's pruning bounds: last round and minimum similarity."""
        kth_match = matches.filter(col("rank") == self.partners).select(
            "number", "last_turn", "jaccard"
        )
        last_round = when(
            col("seeks"), coalesce("last_turn", lit(_EVERY_TURN))
        ).otherwise(_NO_TURN)
        bounds = last_round.alias("last_turn"), coalesce(
            "jaccard", lit(self.min_jaccard)
        ).alias("floor")
        with_bounds = sets.join(kth_match, "number", "left")
        return with_bounds.select(
            "number", "turn", *bounds, "codes", explode(buckets).alias("bucket")
        )

    def _extended(
        self, matches: DataFrame, entries: DataFrame, num_entries: int
    ) -> DataFrame:
        """Merge the pairs found in ``entries`` into ``matches`` and prune those that cannot reach the final top k."""
        num_tasks = max(
            math.ceil(num_entries / TASK_ENTRIES),
            self.sets.sparkSession.sparkContext.defaultParallelism,
        )
        find_pairs = partial(
            best_pairs, min_jaccard=self.min_jaccard, partners=self.partners
        )
        pairs = entries.repartition(num_tasks, "bucket").mapInArrow(
            find_pairs, PAIR_SCHEMA
        )
        pairs = pairs.union(matches.select(pairs.columns)).repartition("number")
        pairs = pairs.groupBy("number", "other", "shared", "jaccard").agg(
            F.min("turn").alias("turn")
        )
        set_window = Window.partitionBy("number")
        round_id = col("turn")
        round_window = set_window.orderBy("turn").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        pairs = pairs.withColumn(
            "last_turn", nth_value("turn", self.partners).over(round_window)
        )
        pairs = pairs.filter(round_id <= coalesce("last_turn", round_id))
        ranked = pairs.withColumn(
            "rank", row_number().over(set_window.orderBy(desc("jaccard"), "other"))
        )
        # Keep all pairs from earlier rounds: later bands may lower last_turn, moving them up the ranking.
        return self._stored(
            ranked.filter(
                (col("rank") <= self.partners) | (round_id < col("last_turn"))
            )
        )

    def _extended_by_tiles(self, matches: DataFrame, sets: DataFrame) -> DataFrame:
        """Search the hot ``buckets`` one round at a time, so sets with enough neighbours skip the large tranches."""
        for (round_id,) in sorted(sets.select("turn").distinct().collect()):
            entries = self._entries(sets, col("buckets"), matches)
            is_query, is_target = col("last_turn") >= round_id, col("turn") == round_id
            grid_dims = (
                ceil(count_if(condition) / TILE_SETS)
                for condition in (is_query, is_target)
            )
            grids = (
                entries.groupBy("bucket")
                .agg(*grid_dims)
                .toDF("bucket", "height", "width")
            )
            grids = self._stored(grids.filter("height > 0 AND width > 0"))
            if num_tiles := grids.agg(F.sum(col("height") * col("width"))).collect()[0][
                0
            ]:
                joined = Lookup.measure(grids, "bucket").join(entries)
                queries = _in_tiles(
                    joined.filter(is_query), "height", "width"
                ).withColumn("turn", lit(_NEVER))
                targets = _in_tiles(
                    joined.filter(is_target), "width", "height"
                ).withColumn("last_turn", lit(_NO_TURN))
                matches = self._extended(
                    matches, queries.unionByName(targets), 2 * num_tiles * TILE_SETS
                )
        return matches

    def _stored(self, df: DataFrame) -> DataFrame:
        return materialize(df, f"{self.folder}/{files.unique_name()}")


def _in_tiles(entries: DataFrame, dealt: str, repeated: str) -> DataFrame:
    """Hash entries along the ``dealt`` grid axis and replicate them along ``repeated``. Each tile becomes a bucket."""
    tiled = entries.withColumn(dealt, pmod(xxhash64("number"), dealt))
    tiled = tiled.withColumn(repeated, explode(sequence(lit(0), col(repeated) - 1)))
    return tiled.withColumn("bucket", xxhash64("bucket", "height", "width")).drop(
        "height", "width"
    )
