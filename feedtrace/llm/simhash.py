"""Weighted SimHash for short texts and pigeonhole-based near-duplicate search, using built-in Spark functions.

The features of a text of n characters are its shingles of about log2(n) characters: long enough to be rare in other
texts, short enough to tolerate typos, and independent of script and word boundaries. They vote on 24 blocks of 64 bits.
With equal weights, any edit would flip a few bits in nearly every block. Each block therefore uses its own weights,
skewed so that the top three features determine its value. An edit then changes some blocks and leaves the rest intact,
and by the pigeonhole principle two hashes that differ in fewer than 24 blocks collide in at least one bucket.

Any two texts in a bucket with similar hashes and lengths are eventually compared or connected. The most likely pairs
come first: each text with its bucket's centre, and with its neighbours when the bucket is sorted by other blocks
(Charikar, 2002). This connects a cluster of near-duplicates with two pairs per member. Pairs still in different
components are then compared tile by tile. With many near misses this is quadratic, but those pairs aren't materialized.
"""

from __future__ import annotations

from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from feedtrace.functions.arrays import with_pushdown_barrier
from feedtrace.llm.linking import find_collision_buckets
from feedtrace.operators.skew import lookup_join, with_lag
from feedtrace.workspace import materialize, stored_result

# Each feature votes in a single panel (a group of four blocks), which limits the aggregate updates per vote.
_PANELS, _PANEL_BLOCKS = 6, 4
BLOCKS = _PANELS * _PANEL_BLOCKS
# A text gets about _VOTES votes, plus one per _FEATURES_PER_VOTE features. Features of short texts vote several times.
_VOTES, _FEATURES_PER_VOTE = 96, 16
# A block's top features are those nearest to its three poles by XOR distance. The poles' leading bits all differ.
_POLES = [
    [
        (
            (block + pole_idx) % 4 << 62
            | block << 60
            | Random(3 * block + pole_idx).getrandbits(60)
        )
        - 2**63
        for pole_idx in range(3)
    ]
    for block in range(_PANEL_BLOCKS)
]
# A sketch holds one byte per block. Sketches of unrelated texts differ in 96 +/- 7 of their 192 bits.
_SKETCH_COLUMNS = [f"sketch_{i}" for i in range(BLOCKS // 8)]
_MAX_DISTANCE = 76
# Buckets are split into tiles of at most roughly _TILE_MEMBERS members. Long texts are expensive to compare, so even
# buckets of a few dozen members are split, into up to _EARLY_TILES tiles. Both only affect how work is distributed.
_TILE_MEMBERS, _EARLY_TILES = 2048, 8


def _feature_votes(texts: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per feature vote, with the feature hash as ``vote`` and its assigned ``panel``.

    The hash of the trigram at each position determines whether that feature is sampled and whether its length is
    rounded up or down, so texts of similar length get similar features. For very short texts, where the logarithm is
    too steep for that, feature length grows by at most 0.2 per character. The first feature always votes.
    """
    # UTF-16 bytes can be indexed by offset, whereas a string has to be scanned from the start.
    padded = texts.withColumn(
        "units",
        with_pushdown_barrier(encode(concat(lit(" "), "text", lit(" ")), "UTF-16BE")),
    )
    sized = padded.selectExpr(*keys, "units", "length(text) AS length").selectExpr(
        "*",
        "int(256 * greatest(least(log2(length - 4), length / 5), 2)) AS width",
        f"int(65536 * ({_VOTES} / (length + 1) + 1 / {_FEATURES_PER_VOTE})) AS share",
    )
    return (
        sized.withColumn("turn", explode(expr("sequence(0, share, 65536)")))
        .withColumn("at", explode(expr("sequence(1, length(units) - 3, 2)")))
        .withColumn("draw", expr("hash(substring(units, at, 6))"))
        .filter("(turn | (draw >>> 16)) < share OR at = 1")
        .withColumn(
            "vote",
            expr(
                "xxhash64(turn, substring(units, at, ((width + (draw & 255)) >> 8) << 1))"
            ),
        )
        .selectExpr(
            *keys, "length", "vote", f"((vote & 65535) * {_PANELS}) >> 16 AS panel"
        )
    )


def with_simhash(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its ``length`` and its SimHash ``blocks``. Blocks without votes are null.

    The other columns must uniquely identify a row. No shuffle is needed if the input is partitioned by some of them.
    """

    def majority_vote(poles: list[int]) -> Column:
        first, second, third = (f"(min(vote ^ {pole}) ^ {pole})" for pole in poles)
        return expr(f"({first} & {second}) | ({third} & ({first} | {second}))")

    keys = [name for name in texts.columns if name != "text"]
    votes_by_panel = _feature_votes(texts, keys).groupBy(*keys, "length", "panel")
    panel_blocks = votes_by_panel.agg(
        *(majority_vote(poles).alias(f"block_{i}") for i, poles in enumerate(_POLES))
    )
    block_positions = (divmod(i, _PANEL_BLOCKS) for i in range(BLOCKS))
    blocks = (
        expr(f"max(block_{i}) FILTER (WHERE panel = {panel})")
        for panel, i in block_positions
    )
    return panel_blocks.groupBy(*keys, "length").agg(array(*blocks).alias("blocks"))


def _sketch(number: int) -> Column:
    """Pack a middle byte from each of eight blocks. The outer bytes are biased by panel and pole selection."""
    byte_exprs = (
        f"(zeroifnull(blocks[{8 * number + byte}]) >> 24 & 255) << {8 * byte}"
        for byte in range(8)
    )
    return expr(" | ".join(f"({byte_expr})" for byte_expr in byte_exprs))


@stored_result
def bucket_members(hashed: DataFrame) -> DataFrame:
    """Return the ``bucket``, its ``size`` and a ``member`` struct for each text in a bucket with collisions.

    ``hashed`` is the output of :func:`with_simhash`, with a unique ``node`` and a text ``digest`` as a tie-breaker.
    Members sort by ``company``, the total size of their buckets. In a cluster of variants, the maximum is the original.
    """
    members = find_collision_buckets(
        hashed.select(explode("blocks").alias("bucket"), "node").dropna()
    )
    bucket_size_totals = members.groupBy("node").agg(F.sum("size").alias("company"))
    node_attributes = hashed.withColumns(
        {name: _sketch(i) for i, name in enumerate(_SKETCH_COLUMNS)}
    ).join(bucket_size_totals, "node")
    member = struct("company", "digest", "node", "length", *_SKETCH_COLUMNS).alias(
        "member"
    )
    return members.join(
        node_attributes.select("node", member).hint("shuffle_hash"), "node"
    ).drop("node")


def _pair_with_centre(members: DataFrame) -> DataFrame:
    return lookup_join(
        members,
        members.groupBy("bucket").agg(F.max("member").alias("partner")),
        ["bucket"],
    )


def _pair_with_neighbour(members: DataFrame) -> DataFrame:
    """Pair adjacent members in a bucket-specific sketch order. Range partitioning splits large buckets across tasks."""
    start = array(*(col("member")[name] for name in _SKETCH_COLUMNS))[
        pmod("bucket", lit(len(_SKETCH_COLUMNS)))
    ]
    rotated = expr(
        "shiftleft(start, int(bucket & 56)) | shiftrightunsigned(start, int(64 - (bucket & 56)))"
    )
    sort_keys = {
        "further": rotated,
        "rest": struct(*(f"member.{name}" for name in (*_SKETCH_COLUMNS, "digest"))),
    }
    partitioned = (
        members.withColumn("start", start)
        .withColumns(sort_keys)
        .repartitionByRange("bucket", *sort_keys)
    )
    partitioned = materialize(
        partitioned.select(
            "bucket", "member", "further", spark_partition_id().alias("range_no")
        )
    )
    keyed = partitioned.withColumn("rest", sort_keys["rest"])
    return with_lag(
        keyed, ["bucket"], list(sort_keys), col("range_no"), "member", "partner"
    )


def bucket_pairs(hashed: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Return the most likely ``member`` and ``partner`` pairs, flagging whether the partner is a bucket centre.

    :func:`open_pairs` returns the remaining pairs. Pass ``members`` to avoid recomputing :func:`bucket_members`.
    """
    members = bucket_members(hashed) if members is None else members
    centre_pairs = _pair_with_centre(members).selectExpr(
        "member", "partner", "true AS has_centre"
    )
    neighbour_pairs = _pair_with_neighbour(members.filter("size > 2")).selectExpr(
        "member", "partner", "false"
    )
    return centre_pairs.union(neighbour_pairs).filter("member.node <> partner.node")


def _are_close(one: str, other: str, min_length_ratio: float) -> Column:
    hamming_distance = sum(
        expr(f"bit_count({one}.{name} ^ {other}.{name})") for name in _SKETCH_COLUMNS
    )
    lengths = f"{one}.length", f"{other}.length"
    return (hamming_distance <= _MAX_DISTANCE) & (
        least(*lengths) >= greatest(*lengths) * min_length_ratio - 1e-9
    )


@stored_result
def candidate_pairs(
    hashed: DataFrame, min_length_ratio: float, members: DataFrame | None = None
) -> DataFrame:
    """Return the most likely pairs with similar sketches and lengths as nodes ``one``, ``other`` and ``has_centre``.

    ``one`` is the smaller member, so a node appears as ``one`` in at most three pairs per block.
    """
    endpoints = least("member", "partner")["node"].alias("one"), greatest(
        "member", "partner"
    )["node"].alias("other")
    close_pairs = bucket_pairs(hashed, members).filter(
        _are_close("member", "partner", min_length_ratio)
    )
    return close_pairs.groupBy(*endpoints).agg(F.max("has_centre").alias("has_centre"))


def _unresolved_bucket_members(
    members: DataFrame, labels: DataFrame, tried: DataFrame
) -> DataFrame:
    """Return members of buckets that span multiple components. ``is_outsider`` flags those outside the largest."""
    large_bucket_members = (
        members.filter("size > 2")
        .select("bucket", "size", "member.*")
        .drop("company", "digest")
    )
    labelled = large_bucket_members.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )
    components_by_bucket = labelled.groupBy("bucket", "label").count().groupBy("bucket")
    bucket_stats = components_by_bucket.agg(
        F.max(struct("count", "label"))["label"].alias("largest"),
        count("*").alias("n_groups"),
    )
    entries = materialize(
        lookup_join(labelled, bucket_stats.filter("n_groups > 1"), ["bucket"])
    )
    compared_nodes = tried.groupBy(col("one").alias("node")).agg(
        collect_list("other").alias("tried")
    )
    nodes = (
        entries.groupBy("node")
        .agg(collect_list("bucket").alias("buckets"))
        .join(compared_nodes, "node", "left")
    )
    return entries.join(nodes, "node").selectExpr(
        *labelled.columns,
        "label <> largest AS is_outsider",
        "ifnull(tried, array()) AS tried",
        "filter(buckets, b -> b < bucket) AS earlier_buckets",
    )


def open_pairs(
    entries: DataFrame, min_length_ratio: float, extra_filter: Column | None = None
) -> DataFrame:
    """Return close pairs of :func:`open_members` not yet connected or compared, aliased as ``one`` and ``other``.

    Each member is assigned to one tile of its bucket, and members outside the largest component are replicated to every
    tile. Nodes that share several buckets are paired only in the first. Extra columns of ``entries`` are passed
    through, and ``extra_filter`` is evaluated on them last, only for pairs that meet all other conditions.
    """
    n_tiles = expr(
        f"greatest((size - 1) DIV {_TILE_MEMBERS} + 1, least(size DIV 16, {_EARLY_TILES}))"
    )
    replicated = entries.filter("is_outsider").withColumn(
        "tile", explode(sequence(lit(0), n_tiles - 1))
    )
    salted = entries.withColumn("tile", pmod(xxhash64("node"), n_tiles))
    # Tiles are small in bytes but expensive to process, so set the partition count instead of leaving it to AQE.
    n_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        side.repartition(n_partitions, "bucket", "tile")
        for side in (replicated, salted)
    )
    is_unresolved = expr(
        "one.label <> other.label AND (one.node < other.node OR NOT other.is_outsider)"
    )
    is_compared = expr(
        "array_contains(one.tried, other.node) OR array_contains(other.tried, one.node)"
    )
    is_first_shared_bucket = ~arrays_overlap(
        "one.earlier_buckets", "other.earlier_buckets"
    )
    pairs = left.alias("one").join(
        right.hint("merge").alias("other"), ["bucket", "tile"]
    )
    is_unresolved &= (
        _are_close("one", "other", min_length_ratio)
        & is_first_shared_bucket
        & ~is_compared
    )
    return pairs.filter(
        is_unresolved if extra_filter is None else when(is_unresolved, extra_filter)
    )


@stored_result
def open_members(
    members: DataFrame, labels: DataFrame, tried: DataFrame, min_length_ratio: float
) -> DataFrame:
    """Return the ``members`` that still belong to an unresolved pair in their bucket, with ``node`` and ``label``.

    ``tried`` is the output of :func:`candidate_pairs`, and ``labels`` holds the connected components of its matches.
    A node without a label is its own component.
    """
    entries = materialize(_unresolved_bucket_members(members, labels, tried))
    endpoints = explode(array("one.node", "other.node")).alias("node")
    return entries.join(
        open_pairs(entries, min_length_ratio).select("bucket", endpoints).distinct(),
        ["bucket", "node"],
    )
