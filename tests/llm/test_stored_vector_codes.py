"""Tests for reusing trained codebooks: persistence, encoding new vectors, decoding and resuming training."""

import numpy as np
import pytest

from feedmend.llm.vector_codes import CompressedVectors, Quantiser, compress_vectors

QUANTISER = Quantiser(parts=2, entries=8, rounds=1, scale=64, block_points=16)
VECTORS = np.random.default_rng(5).uniform(-1, 1, (120, 6))


def make_vectors_df(spark, vectors: list):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).coalesce(2)


def squared_distances(vectors: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, indexed by vector, subspace and centroid."""
    points = (
        np.floor(vectors * QUANTISER.scale)
        .astype(np.int64)
        .reshape(len(vectors), QUANTISER.parts, 1, -1)
    )
    return ((points - codebooks) ** 2).sum(axis=-1)


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory) -> CompressedVectors:
    path = str(tmp_path_factory.mktemp("vectors") / "codes")
    compress_vectors(make_vectors_df(spark, VECTORS.tolist()), QUANTISER).save(path)
    return CompressedVectors.load(spark, path)


def test_stored_codes_decode_with_reported_reconstruction_error(stored):
    rows = stored.decoded().collect()
    assert len(rows) == len(VECTORS)
    for row in rows:
        assert row.embedding == stored.decode(row.code).tolist()
        residual = (
            np.floor(VECTORS[row.vec_id] * stored.scale)
            - np.array(row.embedding) * stored.scale
        )
        assert residual @ residual == row.error


@pytest.mark.parametrize("spread", [0.01, 5_000])
def test_encode_assigns_nearest_centroids_at_any_magnitude(spark, stored, spread):
    vectors = np.random.default_rng(6).uniform(-spread, spread, (40, 6))
    vectors[0, 2:] = 0
    encoded = stored.encode(
        make_vectors_df(
            spark,
            [vectors[0, :2].tolist(), *vectors[1:].tolist(), None, [float("nan")]],
        )
    )
    expected = squared_distances(vectors, stored.codebooks)
    assert np.array_equal(encoded.codebooks, stored.codebooks)
    assert [
        (row.vec_id, list(row.code), row.error)
        for row in sorted(encoded.codes.collect())
    ] == [
        (vec_id, dists.argmin(axis=1).tolist(), dists.min(axis=1).sum())
        for vec_id, dists in enumerate(expected)
    ]


def test_training_resumes_from_stored_codebooks(spark, stored):
    points = (
        np.floor(VECTORS * QUANTISER.scale)
        .astype(np.int64)
        .reshape(len(VECTORS), QUANTISER.parts, -1)
    )
    nearest = squared_distances(VECTORS, stored.codebooks).argmin(axis=-1)
    expected = stored.codebooks.copy()
    for subspace, centroid_id in np.ndindex(QUANTISER.parts, QUANTISER.entries):
        if len(members := points[nearest[:, subspace] == centroid_id, subspace]):
            expected[subspace, centroid_id] = members.sum(axis=0) // len(members)
    trained = compress_vectors(
        make_vectors_df(spark, VECTORS.tolist()), QUANTISER, start=stored.codebooks
    )
    assert np.array_equal(trained.codebooks, expected)


def test_encode_rejects_vector_exceeding_codebook_dimensions(spark, stored):
    with pytest.raises(ValueError, match="length 7"):
        stored.encode(make_vectors_df(spark, [[0.0] * 7]))
