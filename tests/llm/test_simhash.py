import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tickladder.llm import simhash
from tickladder.llm.components import connected_components
from tickladder.llm.frames import stored


@pytest.mark.parametrize(("max_distance", "max_bucket"), [(3, 256), (3, 8), (4, 40)])
def test_finds_all_hamming_neighbours_with_skewed_buckets(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_bucket)
    base_hash = rng.getrandbits(64)
    noisy_bits = [0, 31, 32, 63, *rng.sample(range(1, 31), 6), 40, 50]
    masks = [
        sum(1 << bit for bit in rng.sample(noisy_bits, rng.randrange(6)))
        for _ in range(200)
    ]
    masks += [rng.getrandbits(9) for _ in range(150)] + [
        rng.getrandbits(64) for _ in range(50)
    ]
    hashes = sorted({(base_hash ^ mask) - 2**63 for mask in masks})
    nodes = spark.createDataFrame([(value,) for value in hashes], "node bigint")

    rows = simhash.find_hamming_neighbours(
        stored(nodes, "n"), max_distance, max_bucket, stored
    ).collect()
    expected_pairs = {
        (a, b)
        for a, b in combinations(hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }
    assert {
        tuple(sorted((src, dst))) for src, neighbours in rows for dst in neighbours
    } == expected_pairs
    assert max(len(neighbours) for _, neighbours in rows) <= max_bucket


def test_connected_components_of_long_chains_across_partitions(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [(src, [dst]) for chain in chains for src, dst in zip(chain, chain[1:])]
    rng.shuffle(edges)
    neighbours = spark.createDataFrame(edges, "node bigint, others array<bigint>")
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(connected_components(neighbours, stored).collect()) == sorted(
        expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text(1, 2000)
    other_text = generate_text(2, 50)
    rows = [
        (5, text, "b"),
        (5, text, "a"),
        (5, text, "a"),
        (None, text, "c"),
        (9, f"{text} x", "d"),
    ]
    rows += [
        (None, other_text, "e"),
        (None, other_text, "f"),
        (2, None, "g"),
        (1, "", "h"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    deduped_df = simhash.drop_near_duplicates(
        docs.withColumn("row", F.create_map(F.lit(1), F.lit(2)))
    )
    assert deduped_df.columns == [*docs.columns, "row"]
    assert sorted(row.fingerprint for row in deduped_df.collect()) == ["a", "e", "h"]


def test_neighbour_search_and_deduplication_avoid_broadcast_joins(spark, capsys):
    nodes = stored(spark.range(100).select(F.xxhash64("id").alias("node")), "n")
    docs = spark.createDataFrame(
        [(1, generate_text(1, 50))], "doc_id bigint, text string"
    )
    simhash.find_hamming_neighbours(nodes, 3, 256, stored).explain()
    simhash.drop_near_duplicates(docs).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_groups_are_joined_to_documents_without_broadcast(spark, capsys):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(1, 50)),
        (3, generate_text(2, 50)),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    groups = simhash.near_duplicate_groups(docs)
    groups.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(groups.select("doc_id", "component_id").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]
