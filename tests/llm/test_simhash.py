import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from tallylake.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    build_similarity_edges,
    find_near_duplicates,
)
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    has_same_rows,
)


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text, shingle_size=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[start : start + shingle_size]
            for start in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return signed(
        int(
            "0"
            + "".join(
                str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)
            ),
            2,
        )
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def flip_random_bits(rng, value, num_bits, bit_positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bit_positions, num_bits))


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(size):
    for _, text in make_edge_case_rows(200_000 if size == 3 else 50):
        assert compute_fingerprint(text or "", size) == reference_simhash(text, size)


def test_shingle_hash_matches_spark_xxhash64(spark):
    assert (
        compute_fingerprint("Só  THREE\nwords", 3)
        == spark.range(1).select(xxhash64(lit("só three words"))).first()[0]
    )


@pytest.mark.parametrize(
    ("distance", "short_list", "tile"),
    [(3, 64, 512), (3, 2, 4), (5, 8, 16), (0, 64, 512)],
)
def test_similarity_edges_produce_same_components_as_brute_force(
    spark, distance, short_list, tile
):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(150)]
    fingerprints += [
        flip_random_bits(rng, rng.choice(fingerprints), rng.randint(1, 6))
        for _ in range(400)
    ]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(3, 12), range(0, 64, 3))
        for _ in range(300)
    ]
    # Cover every combination of three bytes in which two fingerprints can differ.
    for base, positions in zip(fingerprints[1:], combinations(range(8), 3)):
        fingerprints.append(base ^ sum(1 << 8 * position for position in positions))
    fingerprints = sorted(set(map(signed, fingerprints)))
    edges_df = build_similarity_edges(
        spark.createDataFrame([(fp,) for fp in fingerprints], "fingerprint long"),
        distance,
        short_list,
        tile,
    )
    assert reference_connected_components(
        fingerprints, edges_df.collect()
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_components_use_min_doc_id_and_dedup_keeps_one_document_each(spark):
    words = generate_text(2, 3000).split()
    sliding_window_rows = [
        (200 - step, " ".join(words[4 * step : 2800 + 4 * step])) for step in range(40)
    ]
    rows = [
        *make_edge_case_rows(50),
        *sliding_window_rows,
        *((300 + i, generate_text(3, 40).upper()) for i in range(30)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = reference_connected_components(
        fingerprints, find_near_duplicate_pairs(set(fingerprints), 3)
    )

    def get_min_doc_id(fp):
        ids = (
            doc_id
            for (doc_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in components[fp] and doc_id is not None
        )
        return min(ids, default=None)

    assert max(map(len, components.values())) > 3
    expected = [
        (doc_id, fp, get_min_doc_id(fp)) for (doc_id, _), fp in zip(rows, fingerprints)
    ]
    docs_df = make_documents_df(spark, rows)
    assert has_same_rows(find_near_duplicates(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert has_same_rows(
        deduped_df.select("doc_id"),
        [
            (get_min_doc_id(fp),)
            for fp in {min(component) for component in components.values()}
        ],
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
