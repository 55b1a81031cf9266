"""A uniform random shuffle into shards of exact sizes, using a hypergeometric communication matrix (Gustedt 2008).

If all rows were randomly permuted and then split into shards, the row counts sent from each partition to each shard
would form a multivariate hypergeometric matrix. That matrix is therefore sampled first, from the sizes alone. Each
partition then permutes its rows locally and assigns them to shards according to its matrix row, and each shard permutes
the rows it receives. All permutations are equally likely, and the rows cross the network once.

Everything, including sampling, is a Spark expression. Random values are seeded hashes, so retries are deterministic.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    crc32,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from epiloom.functions.numeric import sum_count_array
from epiloom.runtime import ROWS_PER_TASK, materialise, get_target_parallelism

# Sampling is truncated at this many standard deviations plus this many counts on each side of the mean. By Bernstein's
# inequality, the remaining tail probability is below the resolution of a uniform double.
TAIL_CUTOFF_STDDEVS = 9
TAIL_CUTOFF_COUNTS = 30

# Number of bisection levels after which the submatrices are repartitioned across all cores.
LEVELS_PER_STAGE = 8
# At eight bytes per cell, this is 128 MB: a million partitions by 16 shards.
MAX_BROADCAST_CELLS = 1 << 24

# ``monotonically_increasing_id`` stores the row's position within its partition in the lower 33 bits.
POSITION_MASK = (1 << 33) - 1


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 42, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Assign each row a random ``shard`` and a ``slot``, a contiguous zero-based index within that shard.

    Shard sizes differ by at most one row, with the larger shards first. Assignment ignores row values, so nulls and
    long texts get no special handling and duplicates are not co-located. Input columns named ``shard`` or ``slot``
    are replaced. With fewer rows than shards the last shards are empty, and empty input produces empty output.

    The result is determined by the seed and by row positions within partitions, which are materialised first. Shards
    larger than ``rows_per_task`` are permuted in segments of about that size, so no task sorts an entire large shard.
    """
    if shards < 1 or rows_per_task < 1:
        raise ValueError("shards and rows_per_task must be at least 1")
    indexed_rows = materialise(
        rows.select(
            struct("*").alias("row"),
            spark_partition_id().alias("partition"),
            monotonically_increasing_id().alias("origin"),
        )
    )
    partition_sizes = materialise(
        indexed_rows.groupBy("partition").agg(F.count("*").alias("rows"))
    )
    total_rows = partition_sizes.agg(F.sum("rows")).first()[0] or 0
    matrix = materialise(build_communication_matrix(partition_sizes, shards, seed))

    # Assigning rows to segments independently and then permuting each segment permutes the shard uniformly.
    segment_count = max(1, math.ceil(total_rows / shards / rows_per_task))
    sharded_rows = _assign_shards(indexed_rows, matrix, shards, seed).withColumn(
        "segment", pmod(_seeded_random(seed, "segment"), lit(segment_count))
    )
    preceding_segments = (
        Window.partitionBy("shard")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_offsets = (
        sharded_rows.groupBy("shard", "segment")
        .count()
        .select(
            "shard",
            "segment",
            coalesce(F.sum("count").over(preceding_segments), lit(0)).alias(
                "first_slot"
            ),
        )
    )
    shuffle_window = Window.partitionBy("shard", "segment").orderBy(
        _seeded_random(seed, "arrival"), "origin"
    )
    ranked_rows = sharded_rows.withColumn(
        "place", row_number().over(shuffle_window) - 1
    ).join(segment_offsets, ["shard", "segment"])
    data_columns = [
        col("row")[name].alias(name) for name in rows.drop("shard", "slot").columns
    ]
    return ranked_rows.select(
        *data_columns, "shard", (col("first_slot") + col("place")).alias("slot")
    )


def write_shards(
    rows: DataFrame,
    output_dir: str,
    shards: int,
    seed: int = 42,
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Write the shuffled rows to a new Parquet directory partitioned by ``shard``, with files sorted by ``slot``."""
    sharded_rows = shuffle_into_shards(rows, shards, seed, rows_per_task)
    sharded_rows.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def build_communication_matrix(
    partition_sizes: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Given ``partition_sizes (partition, rows)``, sample the row ``counts`` each ``partition`` sends to each shard.

    Start with one group of all partitions, whose quota for each shard is the shard's size. Bisect the group, sample
    the left half's counts from the quotas, assign the remainder to the right half, and repeat down to single
    partitions. The halves are independent after a split, so only the list of partition sizes is gathered in one task.
    """
    partitions = col("parts")
    counts = col("counts")

    def compute_shard_size(shard: Column) -> Column:
        return call_function("div", col("total") + (shards - 1) - shard, lit(shards))

    sorted_partitions = sort_array(collect_list(struct("partition", "rows")))
    groups = partition_sizes.agg(
        sorted_partitions.alias("parts"), F.sum("rows").alias("total")
    ).select(
        "parts",
        transform(sequence(lit(0), lit(shards - 1)), compute_shard_size).alias(
            "counts"
        ),
    )
    for level in range(max(partition_sizes.count() - 1, 0).bit_length()):
        if level and level % LEVELS_PER_STAGE == 0:
            groups = groups.repartition(
                get_target_parallelism(partition_sizes.sparkSession),
                partitions[0]["partition"],
            )
        midpoint = shiftright(size(partitions) + 1, 1)
        left = F.slice(partitions, 1, midpoint)
        right = F.slice(partitions, midpoint + 1, midpoint)
        key = xxhash64(lit(seed), lit(level), partitions[0]["partition"])
        halves = array(
            struct(left.alias("parts"), col("drawn").alias("counts")),
            struct(
                right.alias("parts"),
                zip_with(counts, "drawn", lambda quota, n: quota - n).alias("counts"),
            ),
        )
        groups = (
            groups.withColumn(
                "drawn",
                sample_multivariate_hypergeometric(
                    counts, sum_count_array(left["rows"]), key
                ),
            )
            .select(inline(halves))
            .filter(size(partitions) > 0)
        )
    return groups.select(explode(partitions["partition"]).alias("partition"), "counts")


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, key: Column
) -> Column:
    """Sample ``draws`` items without replacement from categories of sizes ``counts``; return the count per category."""

    def make_state(
        population: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return struct(
            population.alias("population"),
            remaining_draws.alias("wanted"),
            drawn.alias("drawn"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        def update_state(sampled: Column) -> Column:
            return make_state(
                acc["population"] - count,
                acc["wanted"] - sampled,
                array_append(acc["drawn"], sampled),
            )

        category_key = xxhash64(key, size(acc["drawn"]))
        # Wrap the sample in an array so that it is evaluated only once, although it is used twice.
        return transform(
            array(
                sample_hypergeometric(
                    acc["population"], count, acc["wanted"], category_key
                )
            ),
            update_state,
        )[0]

    initial_state = make_state(
        sum_count_array(counts), draws.cast("long"), array().cast("array<long>")
    )
    return aggregate(counts, initial_state, sample_category)["drawn"]


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement from a ``population`` containing ``successes``.

    Uses weighted reservoir sampling over the outcomes in ascending order: each replaces the current choice with
    probability equal to its share of the cumulative mass. This needs only the ratio of consecutive probabilities, so
    it works for populations of any size.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    tail_cutoff = TAIL_CUTOFF_STDDEVS * sqrt(mean) + TAIL_CUTOFF_COUNTS
    lower_bound = greatest(
        lit(0), draws - (population - successes), floor(mean - tail_cutoff)
    )
    upper_bound = least(draws, successes, ceil(mean + tail_cutoff))

    def update_reservoir(acc: Column, k: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(key, k), 11) / float(1 << 53)
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (population - successes - draws + k + 1)
        )
        odds = acc["share"] * pmf_ratio
        choice = when(uniform < acc["share"], k).otherwise(acc["choice"])
        return struct((odds / (1 + odds)).alias("share"), choice.alias("choice"))

    initial_state = struct(lit(1.0).alias("share"), lower_bound.alias("choice"))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _assign_shards(
    indexed_rows: DataFrame, matrix: DataFrame, shards: int, seed: int
) -> DataFrame:
    """Permute each partition locally and assign consecutive ranges of its rows to successive shards."""
    shard_offsets = aggregate(
        "counts",
        array(lit(0).cast("long")),
        lambda acc, n: array_append(acc, element_at(acc, -1) + n),
    )

    def binary_search_step(shard: Column, step: Column) -> Column:
        return when(get("starts", shard + step) <= col("rank"), shard + step).otherwise(
            shard
        )

    steps = lit([1 << bit for bit in reversed(range(shards.bit_length()))])
    return (
        indexed_rows.sortWithinPartitions(_seeded_random(seed, "departure"), "origin")
        .withColumn("rank", monotonically_increasing_id().bitwiseAND(POSITION_MASK))
        .join(
            _broadcast_if_small(
                matrix.select("partition", shard_offsets.alias("starts")), shards
            ),
            "partition",
        )
        .select(
            "row", "origin", aggregate(steps, lit(0), binary_search_step).alias("shard")
        )
    )


def _broadcast_if_small(matrix: DataFrame, shards: int) -> DataFrame:
    """Broadcast a small matrix; otherwise hint a sort-merge join, which shuffles the rows a second time."""
    return (
        broadcast(matrix)
        if matrix.count() * shards <= MAX_BROADCAST_CELLS
        else matrix.hint("merge")
    )


def _seeded_random(seed: int, salt: str) -> Column:
    """Return a deterministic pseudorandom number per row. Different salts give independent values."""
    return xxhash64(lit(seed), lit(salt), "origin")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Build a shuffled corpus manifest: each document's shard and slot, plus a size and checksum for verification.

    ``size`` is the text's UTF-8 byte length plus one for a separator; null text counts as empty. ``law`` is ``rows``:
    shards are balanced by document count, not bytes. Adding a shard reshuffles all rows, so ``grown_shard`` is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    metadata = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return shuffle_into_shards(metadata, shards).select(
        *metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
