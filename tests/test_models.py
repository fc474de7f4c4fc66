"""Test the classifiers against exact reference fits, exported model tables and held-out data."""

from contextlib import nullcontext
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from cohortline.operators import classifiers
from cohortline.operators.explanations import explain_forest
from cohortline.operators.model_selection import Candidate, evaluate_candidates
from cohortline.operators.shared_fits import NotConvergedError
from cohortline.plans import features_sql, models
from cohortline.sources.tables import create_local_df
from cohortline.study.kidney import CLINICAL_FEATURES, FEATURES, STUDY
from cohortline.study.tables import read_cohort, read_subjects
from tests import brute_force
from tests.comparison import collect_sorted_rows, run_sql

SMALL_STUDY = replace(STUDY, forest=replace(STUDY.forest, trees=4, depth=3))


def _to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def usable(data_dir):
    """Return labeled subjects with complete features, plus their hash and split, ordered by ID."""
    query = f"""
        SELECT * FROM ({features_sql.ASSEMBLE_FEATURES})
        JOIN ({features_sql.TRAIN_TEST_SPLIT}) USING (subject_id)
        JOIN (SELECT subject_id, weekly_km, ckd_risk FROM subjects) USING (subject_id)
        WHERE ckd_risk IN (0, 1) ORDER BY subject_id"""
    return run_sql(query, data_dir).to_pandas()


@pytest.fixture(scope="module")
def train(usable):
    return usable[usable.split == "train"]


@pytest.fixture(scope="module")
def held_out(usable):
    return usable[usable.split == "test"]


def _standardize_features(subjects, train_set, features=FEATURES):
    columns = list(features)
    return brute_force.standardize(
        subjects[columns].to_numpy(), train_set[columns].to_numpy()
    )


def _fit_reference_model(train_set, features=FEATURES, penalty=0.01):
    values = _standardize_features(train_set, train_set, features)
    return brute_force.fit_logistic(
        values, train_set.ckd_risk.to_numpy(), penalty, l1_share=0.1
    )


def _compute_reference_metrics(train_set, eval_set, features=FEATURES, penalty=0.01):
    coefficients = _fit_reference_model(train_set, features, penalty)
    values = _standardize_features(eval_set, train_set, features)
    labels = eval_set.ckd_risk.to_numpy()
    auc = brute_force.auc(
        labels, brute_force.predict_probabilities(values, coefficients)
    )
    return auc, brute_force.elastic_net_objective(values, labels, coefficients)


@pytest.fixture(scope="module")
def nodes(spark, data_dir):
    return {
        (row.tree, row.node): row
        for row in models.forest_model(spark, data_dir).collect()
    }


@pytest.fixture(scope="module")
def forest_risks(nodes, train, held_out):
    """Predict probabilities for the held-out subjects by traversing the forest's node table."""
    values = dict(zip(FEATURES, _standardize_features(held_out, train).T))

    def predict_subtree(tree, node_id):
        node = nodes[tree, node_id]
        if node.feature is None:
            return np.full(len(held_out), node.positive_share)
        goes_left = values[node.feature] <= node.threshold
        return np.where(
            goes_left,
            predict_subtree(tree, 2 * node_id),
            predict_subtree(tree, 2 * node_id + 1),
        )

    return np.mean([predict_subtree(tree, 1) for tree in range(50)], axis=0)


def _assert_matches_forest_scores(actual, expected):
    """Assert that more than 99% of the scores match the reference scores.

    A value midway between two training values may fall on either side of a split threshold.
    """
    assert np.mean(np.abs(np.asarray(actual) - expected) < 1e-12) > 0.99


def test_logistic_regression_minimizes_objective(spark, data_dir, train):
    actual = _to_pandas(models.logistic_model(spark, data_dir))
    values = _standardize_features(train, train)
    labels = train.ckd_risk.to_numpy()
    actual_objective, min_objective = (
        brute_force.elastic_net_objective(values, labels, coefficients, 0.01, 0.1)
        for coefficients in (actual.coefficient.to_numpy(), _fit_reference_model(train))
    )
    assert list(actual.term) == ["intercept", *FEATURES] and list(
        actual.position
    ) == list(range(30))
    assert set(actual.n_train) == {len(train)}
    assert 0 <= actual_objective - min_objective < 1e-5
    np.testing.assert_allclose(
        actual.train_mean, [np.nan, *train[list(FEATURES)].mean()]
    )
    np.testing.assert_allclose(actual.train_sd, [np.nan, *train[list(FEATURES)].std()])


def test_node_table_describes_valid_forest(nodes, train, held_out, forest_risks):
    assert {tree for tree, _ in nodes} == set(range(50))
    for (tree, node_id), node in nodes.items():
        children = [
            nodes[tree, k] for k in (2 * node_id, 2 * node_id + 1) if (tree, k) in nodes
        ]
        assert node_id < 2**7 and (node_id == 1 or (tree, node_id // 2) in nodes)
        assert (
            (node.feature is None) == (node.threshold is None) == (len(children) != 2)
        )
        if children:
            assert sum(child.weight for child in children) == node.weight
            positive_weight = sum(
                child.weight * child.positive_share for child in children
            )
            assert positive_weight == pytest.approx(node.weight * node.positive_share)
    assert nodes[0, 1].weight == pytest.approx(len(train), rel=0.05)
    assert brute_force.auc(held_out.ckd_risk, forest_risks) > 0.9


def test_feature_importances_match_gini_gains(spark, data_dir, nodes):
    def compute_impurity(key):
        return (
            nodes[key].weight
            * nodes[key].positive_share
            * (1 - nodes[key].positive_share)
        )

    gains = np.zeros((50, len(FEATURES)))
    for (tree, node_id), node in nodes.items():
        if node.feature is not None:
            child_impurity = compute_impurity((tree, 2 * node_id)) + compute_impurity(
                (tree, 2 * node_id + 1)
            )
            gains[tree, FEATURES.index(node.feature)] += (
                compute_impurity((tree, node_id)) - child_impurity
            )
    expected = (gains / gains.sum(axis=1, keepdims=True)).mean(axis=0)

    actual = _to_pandas(models.feature_importance(spark, data_dir))
    top_predictors = _to_pandas(models.top_predictors(spark, data_dir)).sort_values(
        "rank"
    )
    assert list(actual.feature) == list(FEATURES)
    np.testing.assert_allclose(actual.importance, expected, atol=1e-9)
    assert list(top_predictors.position) == list(np.argsort(-expected)[:10] + 1)
    assert {"age", "diabetes_risk"} <= set(top_predictors.feature[:5])


def test_importance_ties_are_broken_by_feature_order(spark):
    importances = [("b", 1, 0.25), ("c", 2, 0.5), ("a", 3, 0.25)]
    df = create_local_df(
        spark, importances, "feature string, position int, importance double"
    )
    assert collect_sorted_rows(classifiers.top_features(df, 2), "rank", "feature") == [
        (1, "c"),
        (2, "b"),
    ]


def test_both_models_are_evaluated_on_same_held_out_rows(
    spark, data_dir, train, held_out, forest_risks
):
    scores = _to_pandas(models.batch_score(spark, data_dir)).sort_values("subject_id")
    scores_by_model = dict(iter(scores.groupby("model")))
    expected = brute_force.predict_probabilities(
        _standardize_features(held_out, train), _fit_reference_model(train)
    )
    assert (
        np.abs(scores_by_model["Logistic Regression"].ckd_pred_prob - expected).mean()
        < 0.001
    )
    _assert_matches_forest_scores(
        scores_by_model["Random Forest"].ckd_pred_prob, forest_risks
    )
    assert (scores.prediction == (scores.ckd_pred_prob > 0.5)).all()

    comparison = collect_sorted_rows(models.model_comparison(spark, data_dir))
    assert [row[0] for row in comparison] == sorted(scores_by_model)
    for name, n_test, auc, accuracy in comparison:
        model_scores = scores_by_model[name]
        assert list(model_scores.subject_id) == list(
            held_out.subject_id
        ) and n_test == len(held_out)
        assert auc == round(
            brute_force.auc(model_scores.ckd_risk, model_scores.ckd_pred_prob), 3
        )
        assert (
            accuracy
            == round((model_scores.prediction == model_scores.ckd_risk).mean(), 3)
            > 0.8
        )


def test_risk_tiers_and_report_match_forest_scores(
    spark, data_dir, held_out, forest_risks
):
    scores = _to_pandas(models.positive_probability(spark, data_dir)).sort_values(
        "subject_id"
    )
    risks = scores.ckd_pred_prob.to_numpy()
    tiers = np.select([risks < 0.2, risks < 0.45], ["Low", "Moderate"], "High")
    _assert_matches_forest_scores(risks, forest_risks)
    assert list(scores.risk_tier) == list(tiers)

    report = collect_sorted_rows(models.risk_stratification(spark, data_dir))
    assert [row[:2] for row in report] == [("High", 1), ("Low", 2), ("Moderate", 3)]
    for tier, _, n, *metrics in report:
        tier_subjects = held_out[tiers == tier]
        lifestyle_means = tier_subjects[
            ["weekly_km", "bmi", "sleep_hrs", "stress_score"]
        ].mean()
        expected = [
            100 * tier_subjects.ckd_risk.mean(),
            100 * risks[tiers == tier].mean(),
            *lifestyle_means,
        ]
        assert n == len(tier_subjects) and metrics == pytest.approx(
            expected, abs=0.0501
        )


def test_scored_export_overwrites_existing_data(
    spark, data_dir, held_out, forest_risks, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "scored_export"))
    actual = _to_pandas(models.scored_export(spark, data_dir, str(tmp_path)))
    assert spark.read.parquet(str(tmp_path / "scored_export")).columns == STUDY.export
    assert sorted(zip(actual.age, actual.bmi)) == sorted(
        zip(held_out.age, held_out.bmi)
    )
    assert actual.ckd_pred_prob.mean() == pytest.approx(forest_risks.mean(), abs=1e-4)


def test_saved_forest_scores_all_scorable_rows(
    spark, data_dir, held_out, forest_risks, tmp_path
):
    actual = _to_pandas(models.score_all_subjects(spark, data_dir, str(tmp_path)))
    actual = actual.set_index("subject_id")
    splits = (
        run_sql(features_sql.TRAIN_TEST_SPLIT, data_dir)
        .to_pandas()
        .set_index("subject_id")
    )
    scorable_ids = run_sql(features_sql.ASSEMBLE_FEATURES, data_dir)[
        "subject_id"
    ].to_pylist()

    assert actual.split.sort_index().equals(splits.split.sort_index())
    assert sorted(actual.index[actual.scorable]) == sorted(scorable_ids)
    assert (actual.ckd_pred_prob.notna() == actual.scorable).all()
    assert (actual.risk_tier.notna() == actual.scorable).all()
    _assert_matches_forest_scores(
        actual.ckd_pred_prob[held_out.subject_id], forest_risks
    )
    saved_model = PipelineModel.load(str(tmp_path / "models" / "random_forest"))
    assert classifiers.feature_names(saved_model) == list(FEATURES)


def test_contributions_match_decision_paths_and_sum_to_prediction(
    spark, data_dir, nodes, train, held_out, forest_risks
):
    actual = _to_pandas(models.risk_explanations(spark, data_dir)).set_index(
        "subject_id"
    )
    contributions = actual[[f"credit_{name}" for name in FEATURES]].set_axis(
        FEATURES, axis=1
    )
    assert len(actual) == len(run_sql(features_sql.ASSEMBLE_FEATURES, data_dir))
    reconstructed_probs = actual.base_prob + contributions.sum(axis=1)
    np.testing.assert_allclose(reconstructed_probs, actual.ckd_pred_prob, atol=1e-12)
    np.testing.assert_allclose(actual.base_prob, train.ckd_risk.mean(), atol=0.02)
    assert actual.top_feature.equals(
        contributions.idxmax(axis=1).where(contributions.max(axis=1) > 0)
    )
    _assert_matches_forest_scores(
        actual.ckd_pred_prob[held_out.subject_id], forest_risks
    )

    contributions = contributions.loc[held_out.subject_id]
    for name in ("age", "htn", "diabetes_risk"):
        assert np.corrcoef(contributions[name], held_out[name])[0, 1] > 0.6
    values = dict(zip(FEATURES, _standardize_features(held_out, train)[0]))
    expected = dict.fromkeys(FEATURES, 0)
    for tree in range(50):
        node = nodes[tree, 1]
        while node.feature is not None:
            child = nodes[tree, 2 * node.node + (values[node.feature] > node.threshold)]
            expected[node.feature] += (child.positive_share - node.positive_share) / 50
            node = child
    assert dict(contributions.iloc[0]) == pytest.approx(expected)


def test_explanations_match_model_without_assembling_vectors(spark, capsys):
    feature_names = ["wave", "level", "constant"]
    columns = [
        "sin(id) wave",
        "int(id % 7) level",
        "2D constant",
        "int(sin(id) > id % 7 / 9) y",
    ]
    df = spark.range(1300, numPartitions=1).selectExpr("id", *columns)
    settings = classifiers.ForestSettings(trees=5, depth=4, features_per_node=2, seed=1)
    (model,), _ = classifiers.fit_models(df, feature_names, "y", [settings])

    scaled_df = model.transform(df).select(
        "id", vector_to_array(model.stages[1].getOutputCol())
    )
    assert collect_sorted_rows(
        classifiers.scaled_features(df, model, "id")
    ) == collect_sorted_rows(scaled_df)
    explanations_df = explain_forest(df, model, "id", "risk")
    actual = _to_pandas(explanations_df)
    expected_probs = _to_pandas(classifiers.with_probability(df, model, "risk")).risk
    for probs in (
        actual.risk,
        actual.base_prob + actual.filter(like="credit_").sum(axis=1),
    ):
        np.testing.assert_allclose(probs, expected_probs, rtol=0, atol=1e-12)
    explanations_df.explain()
    assert "UDF" not in capsys.readouterr().out


def test_obesity_is_predicted_without_clinical_features(spark, data_dir):
    actual = _to_pandas(models.obesity_predictors(spark, data_dir))
    cohort = _to_pandas(read_cohort(spark, data_dir)).dropna(
        subset=[*actual.feature, "obese"]
    )
    assert len(actual) == 22 and not set(actual.feature) & set(CLINICAL_FEATURES)
    assert actual.importance.sum() == pytest.approx(1)
    assert set(actual.n_train + actual.n_test) == {len(cohort)}
    assert actual.test_auc.between(0.6, 0.92).all()
    assert "sugar_g" in set(actual.nlargest(5, "importance").feature)


def test_feature_group_metrics_match_reference_models(spark, data_dir, train, held_out):
    actual = collect_sorted_rows(models.feature_group_models(spark, data_dir))
    assert [row[1:3] for row in actual] == [
        (size, len(held_out)) for size in (29, 10, 22, 23)
    ]
    for name, _, _, *metrics in actual:
        expected = _compute_reference_metrics(
            train, held_out, models.FEATURE_SETS[name]
        )
        assert metrics == pytest.approx(expected, abs=1e-6)


def test_cross_validation_metrics_match_reference_models(spark, data_dir, train):
    actual = collect_sorted_rows(models.penalty_cross_validation(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        product(["0.001", "0.01", "0.1"], range(5))
    )
    for penalty, fold, n_train, n_eval, *metrics in actual:
        train_set = train[train.draw % 5 != fold]
        eval_set = train[train.draw % 5 == fold]
        expected = _compute_reference_metrics(
            train_set, eval_set, penalty=float(penalty)
        )
        assert (n_train, n_eval) == (len(train_set), len(eval_set))
        assert metrics == pytest.approx(expected, abs=1e-6)


def test_undefined_metrics_are_none_for_single_class_or_empty_folds(spark):
    # Fold 0 has both classes and fold 1 has only positives. Feature b varies only in fold 1.
    rows = [(0, x % 5, 0.1, int(x % 5 > x % 3)) for x in range(30)]
    rows += [(1, 4, 7.0, 1), (1, 3, 9.0, 1)]
    df = create_local_df(spark, rows, "part int, a double, b double, y int")
    candidates = [Candidate(["a", "b"], STUDY.logistic, fold) for fold in range(3)]
    single_class_train, single_class_eval, empty_eval, without_b = evaluate_candidates(
        df, "y", "part", [*candidates, Candidate(["a"], STUDY.logistic, 1)]
    )
    assert single_class_train == (2, 30, None, None)
    assert empty_eval == (32, 0, None, None)
    assert single_class_eval == (30, 2, None, pytest.approx(without_b.log_loss))


def test_forest_is_independent_of_input_partitioning_and_test_rows(spark, small_dir):
    cohort_df = read_cohort(spark, small_dir)
    is_train = STUDY.split.is_train("subject_id")
    perturbed_df = cohort_df.repartition(3, "age").selectExpr(
        "* EXCEPT (bmi, ckd_risk)",
        f"if({is_train}, bmi, 1000) AS bmi",
        f"if({is_train}, ckd_risk, 1 - ckd_risk) AS ckd_risk",
    )
    expected, actual = (SMALL_STUDY.fit_forest(df) for df in (cohort_df, perturbed_df))
    assert expected.stages[1].mean == actual.stages[1].mean
    assert (
        expected.stages[-1].featureImportances == actual.stages[-1].featureImportances
    )


def test_non_training_rows_do_not_affect_forest_partitioning(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(classifiers, "ROWS_PER_PARTITION", 100)
    cohort_df = read_cohort(spark, small_dir)
    unusable_df = spark.range(-2_600_000, 0).toDF("subject_id")
    padded_df = cohort_df.union(STUDY.held_out_rows(cohort_df)).unionByName(
        unusable_df, True
    )
    forests = (SMALL_STUDY.fit_forest(df) for df in (cohort_df, padded_df))
    expected, actual = (
        collect_sorted_rows(classifiers.forest_nodes(spark, forest))
        for forest in forests
    )
    assert expected == actual


def test_forest_partition_count_is_configurable(spark):
    partitioned_df = replace(STUDY.forest, partitions=3).arrange(spark.range(100), "id")
    assert collect_sorted_rows(
        partitioned_df.selectExpr("spark_partition_id()").distinct()
    ) == [(0,), (1,), (2,)]


def test_fit_raises_if_not_converged_within_max_iterations(spark):
    df = spark.range(60).selectExpr(
        "int(id % 2) part", "double(id) a", "int(id % 7 < id / 9) y"
    )
    candidate = Candidate(["a"], replace(STUDY.logistic, iterations=2), 0)
    with pytest.raises(NotConvergedError):
        evaluate_candidates(df, "y", "part", [candidate])


def test_forest_is_identical_with_and_without_caching(spark, small_dir, monkeypatch):
    cohort_df = read_cohort(spark, small_dir).repartition(5)
    cached_model = SMALL_STUDY.fit_forest(cohort_df)
    monkeypatch.setattr(classifiers, "persisted", nullcontext)
    uncached_model = SMALL_STUDY.fit_forest(cohort_df)
    assert (
        uncached_model.stages[-1].featureImportances
        == cached_model.stages[-1].featureImportances
    )


def test_non_finite_derived_feature_excludes_subject_from_training(spark, small_dir):
    formulas = {**STUDY.formulas, "excess": "sqrt(bmi - 25)"}
    study = replace(STUDY, formulas=formulas, features=["age", "excess"])
    train_df = study.training_rows(study.enrich(read_subjects(spark, small_dir)))
    assert train_df.selectExpr("min(bmi)").first()[0] == 25


def test_training_without_positive_labels_predicts_zero(spark, small_dir):
    negatives_df = read_cohort(spark, small_dir).where("ckd_risk = 0")
    for model in SMALL_STUDY.fit(
        negatives_df, SMALL_STUDY.logistic, SMALL_STUDY.forest
    ).models:
        scored_df = SMALL_STUDY.score(SMALL_STUDY.held_out_rows(negatives_df), model)
        assert set(collect_sorted_rows(scored_df, "ckd_pred_prob", "risk_tier")) == {
            (0.0, "Low")
        }


def test_logistic_regression_returns_null_coefficients_on_empty_input(spark, empty_dir):
    terms_df = models.logistic_model(spark, empty_dir)
    assert collect_sorted_rows(terms_df, "n_train", "coefficient") == [(0, None)] * 30


def test_forest_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(classifiers.NoTrainingRowsError, match="ckd_risk"):
        models.forest_model(spark, empty_dir)
