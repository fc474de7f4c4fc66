"""Tests for scoring other tables with a study's saved models, without refitting."""

from pathlib import Path

import pytest

from cohortline.__main__ import main
from cohortline.plans import models, screenings, studies
from cohortline.sources.tables import MissingColumnsError
from cohortline.study.kidney import FEATURES, STUDY
from cohortline.study.saved_models import (
    FOREST,
    LOGISTIC,
    MissingModelError,
    score_table,
)
from cohortline.study.spec import Study
from cohortline.study.tables import read_raw_table, table_path
from tests import brute_force
from tests.comparison import collect_sorted_rows


def _get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_saved_models_reproduce_study_probabilities(
    spark, small_dir, tmp_path, monkeypatch
):
    studies.study_summary(spark, small_dir, str(tmp_path))
    exported_probs = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scored_export"), "ckd_pred_prob"
    )
    models_dir = f"{tmp_path}/models"
    mtimes_before = _get_file_mtimes(tmp_path / "models")
    monkeypatch.delattr(Study, "fit")

    scored_df = models.score_all_subjects(spark, small_dir, models_dir=models_dir)
    test_df = scored_df.where("split = 'test' AND scorable AND ckd_risk IS NOT NULL")
    assert collect_sorted_rows(test_df, "ckd_pred_prob") == exported_probs

    read_raw_table(spark, small_dir, "subjects").drop("ckd_risk").write.parquet(
        f"{tmp_path}/new"
    )
    main(["score", models_dir, "--table", f"{tmp_path}/new", "--output", str(tmp_path)])
    forest_scores_df = (
        spark.read.parquet(f"{tmp_path}/scores")
        .where(f"model = '{FOREST}'")
        .drop("model")
    )
    assert collect_sorted_rows(forest_scores_df) == collect_sorted_rows(
        scored_df, *forest_scores_df.columns
    )
    assert _get_file_mtimes(models_dir) == mtimes_before


def test_screenings_are_scored_independently(spark, data_dir, tmp_path):
    scores_pdf = models.score_with_saved_models(
        spark, data_dir, str(tmp_path)
    ).toPandas()
    screenings_pdf = STUDY.enrich(
        screenings.screenings_to_subjects(spark, data_dir)
    ).toPandas()
    for model_name in (LOGISTIC, FOREST):
        joined_pdf = screenings_pdf.merge(
            scores_pdf[scores_pdf.model == model_name], how="outer", validate="1:1"
        )
        assert (
            joined_pdf.scorable == joined_pdf[list(FEATURES)].notna().all(axis=1)
        ).all()
        assert (joined_pdf.scorable == joined_pdf.risk_tier.notna()).all()
        eval_pdf = joined_pdf.dropna(subset=["ckd_risk", "ckd_pred_prob"])
        assert brute_force.auc(eval_pdf.ckd_risk, eval_pdf.ckd_pred_prob) > 0.85

    subset_df = read_raw_table(spark, data_dir, "screenings").where(
        "screening_id % 7 = 0"
    )
    subset_df.write.parquet(table_path(f"{tmp_path}/few", "screenings"))
    models_dir = f"{tmp_path}/models"
    rescored_df = models.score_with_saved_models(
        spark, f"{tmp_path}/few", str(tmp_path), models_dir
    )
    assert (
        len(rescored_df.toPandas().merge(scores_pdf))
        == rescored_df.count()
        == 2 * subset_df.count()
    )


def test_scoring_error_names_missing_model_or_column(spark, small_dir, tmp_path):
    subjects_df = read_raw_table(spark, small_dir, "subjects")
    with pytest.raises(MissingModelError, match=LOGISTIC):
        score_table(subjects_df, STUDY, str(tmp_path), str(tmp_path))
    with pytest.raises(MissingColumnsError, match="fiber_g"):
        score_table(subjects_df.drop("fiber_g"), STUDY, str(tmp_path), str(tmp_path))
