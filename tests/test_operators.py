"""Test the generic operators against brute-force results on skewed inputs."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.functions.text import normalize_name
from firmlake.operators import hot_keys, similarity
from firmlake.operators.hot_keys import find_hot_keys, left_join_all
from firmlake.operators.joins import decode_arrays, lookup_join, skew_join
from firmlake.operators.ordered import OrderedGroups
from firmlake.operators.overlaps import sets_sharing_two_items, union_sizes
from firmlake.operators.partitions import ensure_scan_parallelism
from firmlake.operators.similarity import generate_candidate_pairs, find_similar_names
from firmlake.session import run_concurrently
from firmlake.sources.lake import read_table
from firmlake.workspace import materialize
from tests.support.compare import executed_plan, sort_rows, collect_sorted_rows
from tests.support.graphs import build_adjacency
from tests.support.plans import count_shuffled_rows

pytestmark = pytest.mark.usefixtures("cluster_like")


def generate_skewed_pairs(
    seed: int, num_samples: int, left_bound: int, right_bound: int
) -> list[tuple[str, str]]:
    """Generate distinct random pairs heavily skewed toward low values."""
    rng = random.Random(seed)
    return sorted(
        {
            tuple(
                str(int(rng.random() ** 3 * bound))
                for bound in (left_bound, right_bound)
            )
            for _ in range(num_samples)
        }
    )


@pytest.fixture
def early_splitting(configure):
    """Lower the AQE size thresholds so that small test partitions trigger skew splitting."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, early_splitting):
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    counts_df = df.groupBy("key").count()
    plain_join_df = df.join(counts_df, "key")
    skew_join_df = skew_join(df, counts_df, "key")
    assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)
    assert "skew=true" in executed_plan(skew_join_df)
    assert "skew=true" not in executed_plan(plain_join_df)


def test_left_join_all_distributes_hot_keys_from_either_side(
    spark, early_splitting, monkeypatch
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 2000)

    def make_table(id_column: str, key_expr: str) -> DataFrame:
        return spark.range(0, 30_000, numPartitions=8).selectExpr(
            f"{key_expr} AS key", f"id AS {id_column}"
        )

    left_df = make_table(
        "left_id",
        "CASE WHEN id % 10 = 0 THEN nullif(id, 0) WHEN id % 10 < 8 THEN 10 ELSE -1 END",
    )
    right_dfs = [
        make_table("first_id", "IF(id % 10 = 0, id, 20)"),
        make_table("second_id", "id * 4"),
    ]
    assert collect_sorted_rows(find_hot_keys("key", left_df, *right_dfs)) == [
        (-1,),
        (10,),
        (20,),
    ]

    joined_rows = (
        left_join_all(left_df, "key", right_dfs)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected_df = left_df.join(right_dfs[0], "key", "left").join(
        right_dfs[1], "key", "left"
    )
    assert sort_rows(row[:-1] for row in joined_rows) == collect_sorted_rows(
        expected_df
    )
    assert max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 5


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1 << 20, True), (0, False)])
def test_lookup_join_broadcasts_only_within_limit(spark, limit, is_broadcast):
    df = spark.range(3).toDF("code")
    lookup_df = spark.range(2).selectExpr("id AS code", "id + 10 AS label")
    joined_df = lookup_join(df, lookup_df, "code", limit=limit)
    assert collect_sorted_rows(joined_df) == [(0, 10), (1, 11), (2, None)]
    assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_decode_arrays_preserves_order_with_map_and_join(spark, limit):
    arrays = [["7", "x", "150", "7", None, "0"], ["x"], [], None]
    df = spark.createDataFrame(list(enumerate(arrays)), "id int, codes array<string>")
    labels_df = spark.range(200).selectExpr("string(id)", "'L' || nullif(id, 0)")
    decoded_df = decode_arrays(df, "codes", labels_df, limit)
    assert collect_sorted_rows(decoded_df) == [
        (0, ["L7", "L150", "L7"]),
        (1, []),
        (2, []),
        (3, []),
    ]


def test_ordered_groups_match_window_functions_and_split_large_groups(spark):
    df = spark.range(600).selectExpr(
        "CASE WHEN id >= 560 THEN id DIV 3 WHEN id % 4 = 0 THEN nullif(id % 28, 0) ELSE 12 END AS key",
        "hash(id) AS moment",
        "nullif(id % 5, 0) AS value",
    )
    ordered = OrderedGroups.of(df, ["key"], ["moment"])
    actual_df = (
        ordered.with_previous("before", "value")
        .with_next("after", "value")
        .with_position("position")
        .rows()
    )
    window = Window.partitionBy("key").orderBy("moment")
    expected_df = df.select(
        "*",
        *(
            column.over(window)
            for column in (F.lag("value"), F.lead("value"), F.row_number())
        ),
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)
    assert (
        ordered.rows()
        .where("key = 12")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 2
    )


@pytest.mark.parametrize("small_set", [0, 4, 1000])
def test_union_sizes_are_exact_for_any_small_set_threshold(spark, small_set):
    owner_sets = generate_skewed_pairs(1, 400, 120, 50)
    memberships = generate_skewed_pairs(2, 500, 40, 300)
    items_by_set = build_adjacency(memberships)
    unions = {
        owner: set().union(*(items_by_set.get(name, ()) for name in sets))
        for owner, sets in build_adjacency(owner_sets).items()
    }
    actual_df = union_sizes(
        spark.createDataFrame(owner_sets, ["owner", "set"]),
        spark.createDataFrame(memberships, ["set", "item"]),
        small_set,
    )
    assert collect_sorted_rows(actual_df) == sort_rows(
        (owner, len(union)) for owner, union in unions.items() if union
    )


def test_finds_all_set_pairs_sharing_at_least_two_items(spark):
    memberships = generate_skewed_pairs(3, 700, 90, 120)
    items_by_set = build_adjacency(memberships)
    overlaps = [
        (a, b, len(items_by_set[a] & items_by_set[b]))
        for a, b in combinations(sorted(items_by_set), 2)
    ]
    actual_df = sets_sharing_two_items(
        spark.createDataFrame(memberships, ["set", "item"])
    )
    assert (
        collect_sorted_rows(actual_df)
        == [overlap for overlap in overlaps if overlap[2] > 1]
        != []
    )


def test_large_set_and_hot_item_do_not_cause_pair_explosion(spark):
    """A self-join on either the large set or the hot item would produce five billion pairs."""
    memberships_df = spark.range(100_000).selectExpr(
        "stack(3, string(id), 'nominee', string(id), 'p' || id, 'cooperative', 'p' || id) AS (set, item)"
    )
    overlapping_df = spark.createDataFrame([("twin", "nominee"), ("twin", "p7")])
    assert collect_sorted_rows(
        sets_sharing_two_items(memberships_df.union(overlapping_df))
    ) == [("7", "twin", 2)]


@pytest.mark.parametrize(
    ("threshold", "crowded"),
    [(0.7, 10**6), (0.7, 0), (0.7, 4), (0.5, 200), (0.5, 8), (1.0, 0)],
)
def test_find_similar_names_matches_brute_force(spark, threshold, crowded):
    rng = random.Random(4)
    stems = [
        "".join(rng.choices("ABCDEFG 12", k=length))
        for length in [3, 4, 6, 12, 20, 30, 66, 68, 72, 400] * 4
    ]
    variants = [
        stem[:edit_pos]
        + rng.choice(["", "A", "ZZ"])
        + stem[edit_pos + rng.randrange(3) :]
        for stem in stems
        for edit_pos in (0, 1, len(stem) // 2, len(stem) - 1, len(stem), len(stem))
    ]
    groups = {
        "large": {*stems, *variants, "", "AB", "AAA", "AAAA", "AAAB", "ABAB", "BABA"},
        "small": {*variants[:40]},
    }

    def jaccard(*names: str) -> float:
        a, b = (
            {name[start : start + 3] for start in range(len(name) - 2)}
            for name in names
        )
        return len(a & b) / max(len(a | b), 1)

    scored_pairs = [
        (group, *pair, jaccard(*pair))
        for group, names in groups.items()
        for pair in combinations(sorted(names), 2)
    ]
    names_df = spark.createDataFrame(
        [(group, name) for group in groups for name in groups[group]], ["town", "name"]
    )
    assert collect_sorted_rows(
        find_similar_names(names_df, "town", threshold, crowded)
    ) == [pair for pair in scored_pairs if pair[3] >= threshold]


def test_candidate_pair_count_is_bounded_for_large_city(spark, large_lake):
    names_df = read_table(spark, large_lake, "estabelecimentos").select(
        normalize_name("nome_fantasia").alias("name")
    )
    city_df = names_df.dropna().distinct().withColumn("town", F.lit("one"))
    assert city_df.count() > 40_000
    # Blocking on single trigrams alone would produce 28 million candidate pairs.
    assert generate_candidate_pairs(city_df, "town", 0.7).count() < 6_500_000


def test_frequent_trigrams_do_not_increase_shuffle_size(spark, configure, monkeypatch):
    rng, shuffled_row_counts = random.Random(5), []
    rows = [("one", "".join(rng.choices("ABCDEFGHIJ", k=30))) for _ in range(200)]
    configure({"spark.sql.adaptive.enabled": "false"})

    def record_shuffle_and_materialize(df: DataFrame) -> DataFrame:
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(similarity, "materialize", record_shuffle_and_materialize)
    pairs_df = find_similar_names(
        spark.createDataFrame(rows, ["town", "name"]), "town", 0.7, crowded=0
    )
    # Each name has nine rare trigrams, which form 45 trigram pairs used as blocking keys.
    assert max(*shuffled_row_counts, count_shuffled_rows(pairs_df)) <= 2 * 9 * len(rows)


def test_lookup_with_many_duplicate_rows_is_not_broadcast(spark):
    duplicates_df = materialize(spark.range(1_100_000).selectExpr("1L AS code"))
    assert "Broadcast" not in executed_plan(
        lookup_join(spark.range(3).toDF("code"), duplicates_df, "code")
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]


@pytest.mark.parametrize(("rows_per_group", "is_spread"), [(1000, True), (1, False)])
def test_scan_is_repartitioned_only_with_too_few_row_groups(
    spark, tmp_path, rows_per_group, is_spread
):
    pq.write_table(
        pa.table({"id": range(1000)}),
        tmp_path / "one file.parquet",
        row_group_size=rows_per_group,
    )
    scan_df = spark.read.parquet(str(tmp_path))
    assert (ensure_scan_parallelism(scan_df) is not scan_df) == (
        is_spread and spark.sparkContext.defaultParallelism > 2
    )
