"""Test the error bounds of approximate and ML jobs against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tariffloom.operators.encoder import LinearEncoder
from tariffloom.plans.banding.analysis import approx_band_load_quantiles
from tariffloom.plans.features.vectors import vector_encoder
from tariffloom.plans.mapping.components import closest_network_tariff
from tariffloom.plans.profiles.models import (
    day_load_estimates,
    load_profile_encoder,
    load_shape_clusters,
)
from tariffloom.plans.readings.usage import approx_sites_per_tariff
from tariffloom.sources.tables import SourceTables
from tariffloom.specifications import load_specification
from tests.support.comparison import assert_same_rows, get_specification_rows
from tests.support.frames import reading, values, write_sources


def assert_near_best_encoding(vectors: list, encodings: list, code_length: int) -> None:
    """Assert that reported reconstruction errors are correct and close to the PCA optimum."""
    matrix = np.array(vectors)
    errors = ((matrix - [row.reconstruction for row in encodings]) ** 2).mean(axis=1)
    assert [row.mse for row in encodings] == pytest.approx(errors)

    tail_singular_values = np.linalg.svd(
        matrix - matrix.mean(axis=0), compute_uv=False
    )[code_length:]
    assert (
        errors.mean() <= 1.001 * (tail_singular_values**2).sum() / matrix.size + 1e-12
    )

    codes = {}
    for vector, row in zip(vectors, encodings, strict=True):
        assert len(row.code) == code_length
        assert codes.setdefault(tuple(vector), row.code) == row.code


def compute_mean_profiles(data_dir: str) -> dict[tuple, tuple[int, np.ndarray]]:
    profiles = defaultdict(list)
    for nmi, suffix, _, _, profile in get_specification_rows(
        "daily_load_profiles", data_dir
    ):
        profiles[nmi, suffix].append(profile)
    return {
        meter: (len(days), np.mean(days, axis=0)) for meter, days in profiles.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    loads = {
        row[:2]: row[2] for row in get_specification_rows("sorted_band_loads", data_dir)
    }
    rows = approx_band_load_quantiles(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(loads) != []
    for row in rows:
        sorted_kwh = loads[row[:2]]
        assert (row.readings, row.max_kwh) == (len(sorted_kwh), sorted_kwh[-1])
        assert row.p50_kwh <= row.p90_kwh <= row.p99_kwh
        tolerance = 0.005 * len(sorted_kwh) + 1
        for quantile, estimate in (
            (0.5, row.p50_kwh),
            (0.9, row.p90_kwh),
            (0.99, row.p99_kwh),
        ):
            min_rank = bisect_left(sorted_kwh, estimate) + 1
            max_rank = bisect_right(sorted_kwh, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(sorted_kwh)
                <= max_rank + tolerance
            )


def test_approx_site_counts_are_within_tolerance_and_dates_are_exact(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in get_specification_rows("exact_sites_per_tariff", data_dir)
    }
    rows = approx_sites_per_tariff(spark, data_dir).collect()

    assert sorted(row[:2] for row in rows) == sorted(exact) != []
    for row in rows:
        site_count, *dates = exact[row[:2]]
        assert row.sites == pytest.approx(site_count, rel=0.05)
        assert [row.first_date, row.last_date] == dates


def test_approx_site_count_is_within_tolerance_at_high_cardinality(spark, tmp_path):
    site_ids = range(50_000)
    register = {"contract": "C", "suffix": "E1", "network_tariff": "N"}
    data_dir = write_sources(
        tmp_path,
        contract_registers=[
            register | {"row_id": i, "contract_pod": str(i)} for i in site_ids
        ],
        meter_readings=[reading(i, nmi=str(i)) for i in site_ids],
    )
    counts = values(approx_sites_per_tariff(spark, data_dir).select("sites"))
    assert counts == pytest.approx([len(site_ids)] * 2, rel=0.05)


@pytest.mark.parametrize("tolerance", [0.0, 0.04])
def test_closest_tariff_is_within_tolerance_of_best_match(spark, data_dir, tolerance):
    similarities = defaultdict(dict)
    for retail, patch, network, similarity in get_specification_rows(
        "pattern_similarities", data_dir
    ):
        similarities[retail, patch][network] = similarity
    rows = closest_network_tariff(spark, data_dir, tolerance=tolerance).collect()

    assert sorted(row[:2] for row in rows) == sorted(similarities) != []
    for row in rows:
        candidates = similarities[row[:2]]
        assert row.candidates == len(candidates)
        assert row.similarity == pytest.approx(candidates[row.network_tariff])
        assert row.similarity >= max(candidates.values()) - tolerance - 1e-12


def test_profile_encoder_matches_optimal_linear_projection(spark, data_dir, tmp_path):
    profiles = {
        row[:3]: row[-1]
        for row in get_specification_rows("daily_load_profiles", data_dir)
    }
    rows = load_profile_encoder(spark, data_dir, output_dir=str(tmp_path)).collect()

    assert sorted(row[:3] for row in rows) == sorted(profiles)
    assert_near_best_encoding([profiles[row[:3]] for row in rows], rows, 8)
    assert LinearEncoder.load(spark, f"{tmp_path}/model").axes.shape == (8, 48)


def test_vector_encoder_fits_on_training_split_only(spark, data_dir, tmp_path):
    embeddings = (
        SourceTables(spark, data_dir).read("embeddings").orderBy("vec_id").collect()
    )
    valid_vectors = {
        vec_id: vector
        for vec_id, vector, _ in embeddings
        if vector
        and len(vector) == 64
        and np.isfinite(np.array(vector, dtype=float)).all()
    }
    training = list(valid_vectors.values())[: 9 * len(valid_vectors) // 10]
    rows = (
        vector_encoder(spark, data_dir, output_dir=str(tmp_path))
        .orderBy("vec_id")
        .collect()
    )

    assert [row.vec_id for row in rows] == list(valid_vectors)
    splits = ["train"] * len(training) + ["validation"] * (
        len(valid_vectors) - len(training)
    )
    assert [row.split_name for row in rows] == splits
    assert_near_best_encoding(training, rows[: len(training)], 16)
    model = LinearEncoder.load(spark, f"{tmp_path}/model")
    assert model.mean == pytest.approx(np.mean(training, axis=0))
    mse_by_split = dict(spark.read.parquet(f"{tmp_path}/mean_error").collect())
    assert mse_by_split["validation"] == pytest.approx(
        np.mean([r.mse for r in rows[len(training) :]])
    )


def test_meters_are_assigned_to_nearest_centroid_and_centroids_are_means(
    spark, data_dir
):
    shapes = compute_mean_profiles(data_dir)
    rows = load_shape_clusters(spark, data_dir).collect()
    centroids = {row.cluster_id: row.centre for row in rows}

    assert sorted(row[:2] for row in rows) == sorted(shapes)
    assert centroids.keys() <= set(range(8))
    for row in rows:
        day_count, shape = shapes[row[:2]]
        assert (row.days, row.centre) == (day_count, centroids[row.cluster_id])
        assert row.distance == pytest.approx(
            np.linalg.norm(shape - row.centre), abs=1e-9
        )
        min_distance = min(
            np.linalg.norm(shape - centroid) for centroid in centroids.values()
        )
        assert row.distance <= min_distance + 1e-9
    for cluster_id, centroid in centroids.items():
        members = [shapes[row[:2]][1] for row in rows if row.cluster_id == cluster_id]
        assert np.linalg.norm(np.mean(members, axis=0) - centroid) <= 0.005


def test_clusters_explain_most_of_the_variance(spark, larger_sample_dir):
    shapes = np.array(
        [shape for _, shape in compute_mean_profiles(larger_sample_dir).values()]
    )
    distances = np.array(
        values(load_shape_clusters(spark, larger_sample_dir).select("distance"))
    )
    assert (distances**2).sum() <= ((shapes - shapes.mean(axis=0)) ** 2).sum() / 5


def test_estimates_cover_held_out_days(spark, data_dir):
    estimates_df = day_load_estimates(spark, data_dir)
    held_out_df = estimates_df.drop("estimated_kwh")
    assert_same_rows(held_out_df, load_specification("held_out_days"), data_dir)
    assert all(
        0 <= kwh < float("inf") for kwh in values(estimates_df.select("estimated_kwh"))
    )


def test_estimates_outperform_previous_day_baseline_for_most_meters(
    spark, larger_sample_dir
):
    error_reductions = defaultdict(float)
    for row in day_load_estimates(spark, larger_sample_dir).collect():
        actual = float(row.actual_kwh)
        baseline = float(row.baseline_kwh)
        error_reductions[row[:2]] += abs(baseline - actual) - abs(
            row.estimated_kwh - actual
        )
    assert len(error_reductions) >= 50
    assert np.mean([reduction > 0 for reduction in error_reductions.values()]) >= 0.6


def test_estimates_have_no_leakage_from_held_out_day_or_later_readings(spark, tmp_path):
    def compute_estimates(later_kwh: int) -> list[float]:
        readings = [
            reading(
                i,
                read_date=date(2021, 3, 1) + timedelta(days=i // 48),
                period_no=i % 48 + 1,
                kwh=Decimal(i % 11 if i < 8 * 48 else later_kwh),
            )
            for i in range(9 * 48 + 20)
        ]
        data_dir = write_sources(tmp_path / str(later_kwh), meter_readings=readings)
        estimates_df = day_load_estimates(spark, data_dir).orderBy("period_no")
        return values(estimates_df.select("estimated_kwh"))

    assert compute_estimates(1) == compute_estimates(500) != []
