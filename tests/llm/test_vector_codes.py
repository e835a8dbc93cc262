"""Tests for product quantisation against a brute-force reference implementation."""

import hashlib
import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from feedmend.llm.hilbert import hilbert_keys
from feedmend.llm.jobs import embedding_codes
from feedmend.llm.vector_blocks import VectorBlock
from feedmend.llm.vector_codes import Quantiser, compress_vectors
from tests.llm.corpora import to_multiset


def reference_quantise(rows, quantiser: Quantiser) -> tuple[list, list[tuple]]:
    """Compute the codebooks and ``(vec_id, code, error)`` rows by brute force."""
    valid = [
        (i, v)
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    valid.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = max(math.ceil(max(len(vector) for _, vector in valid) / quantiser.parts), 1)
    scaled = [
        [math.floor(quantiser.scale * x) for x in v]
        + [0] * (width * quantiser.parts - len(v))
        for _, v in valid
    ]
    codebooks, codes, errors = [], [], 0
    for points in np.split(np.array(scaled), quantiser.parts, axis=1):
        centroids = points[: quantiser.entries].copy()
        for iteration in range(quantiser.rounds + 1):
            distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for centroid_id in set(nearest) if iteration < quantiser.rounds else ():
                centroids[centroid_id] = (
                    points[nearest == centroid_id].sum(axis=0)
                    // (nearest == centroid_id).sum()
                )
        codebooks.append(centroids.tolist())
        codes.append(nearest.tolist())
        errors += distances.min(axis=1)
    return codebooks, [
        (i, bytes(code), error)
        for (i, _), code, error in zip(valid, zip(*codes), errors.tolist())
    ]


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        dict.fromkeys(["row", "part", "parts", "code", "error", "given"], lit("other"))
    )


def assert_matches_brute_force(spark, rows, quantiser):
    compressed, (codebooks, codes) = compress_vectors(
        make_vectors_df(spark, rows), quantiser
    ), reference_quantise(rows, quantiser)
    assert compressed.codebooks.tolist() == codebooks
    assert to_multiset(compressed.codes.collect()) == to_multiset(codes)
    return compressed


def generate_clustered_vectors(count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(12, dim))[rng.integers(12, size=count)] + rng.normal(
        0, 0.02, (count, dim)
    )


def test_embedding_codes_job_matches_brute_force(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    codebooks, codes = reference_quantise(
        [(row["vec_id"], row["embedding"]) for row in rows], Quantiser()
    )
    labels = {row["vec_id"]: row["label"] for row in rows}
    label_errors = Counter()
    for vec_id, _, error in codes:
        label_errors[labels[vec_id]] += error
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = [
        (vec_id, code.hex(), error, label_errors[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert to_multiset(embedding_codes(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_null_labels_are_aggregated_as_one_group(spark, tmp_path):
    rows = [
        (i, vector, [None, 0, 1][i % 3])
        for i, vector in enumerate(generate_clustered_vectors(600, 8).tolist())
    ]
    input_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    input_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    unlabelled = (
        embedding_codes(spark, str(tmp_path)).filter("vec_id % 3 = 0").collect()
    )
    assert (
        {row.label_error for row in unlabelled}
        == {sum(row.error for row in unlabelled)}
        != {0}
    )


@pytest.mark.parametrize("magnitude", [0.01, 1, 10_000])
def test_candidate_pruning_is_exact_with_clusters_ties_and_skew(spark, magnitude):
    points = (generate_clustered_vectors(1_500, 6) * magnitude).tolist()
    rows = [
        (vec_id, points[0 if vec_id % 3 == 0 else vec_id]) for vec_id in range(1_500)
    ]
    assert_matches_brute_force(
        spark, rows, Quantiser(parts=2, entries=20, rounds=3, block_points=8)
    )


def test_edge_case_rows_match_brute_force(spark):
    invalid = [None, [1.0, None], [math.nan], [0.0, math.inf], [-math.inf]]
    valid = [[], [-0.0001], [0.5, -0.5, 0.25, 1.0, 2.0], [0.5, -0.5], [0.5, -0.5]]
    rows = [
        *enumerate([*invalid, *valid]),
        (9, [0.5, -0.5]),
        (9, [0.1]),
        (None, [3.0]),
        (-(2**63), [1.0]),
    ]
    assert_matches_brute_force(spark, rows, Quantiser(entries=3))
    compressed = assert_matches_brute_force(spark, rows, Quantiser())
    assert compressed.codebooks.shape == (4, 9, 2)
    code = compressed.codes.filter("vec_id = 7").first().code
    assert compressed.decode(code).tolist() == [0.5, -0.5, 0.25, 1.0, 2.0, 0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_returns_no_codes_without_valid_rows(spark, rows):
    compressed = compress_vectors(make_vectors_df(spark, rows))
    assert (compressed.codebooks.size, compressed.codes.collect()) == (0, [])


def test_rejects_components_too_large_for_exact_arithmetic(spark):
    with pytest.raises(ValueError, match="too large"):
        compress_vectors(make_vectors_df(spark, [(1, [1e300, 0.0])]))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 5), (3, 4), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_hilbert_ordered_blocks_have_few_candidate_centroids():
    points = np.random.default_rng(2).integers(256, size=(20_000, 3))
    sorted_points = points[np.lexsort(hilbert_keys(points, 8).T[::-1])]
    blocks = [
        VectorBlock(0, chunk.min(0), chunk.max(0), chunk.sum(0), chunk)
        for chunk in np.split(sorted_points, 500)
    ]
    assert np.mean([len(block.shortlist(points[:256])) for block in blocks]) < 256 / 8
