"""Cohort study specification."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from cohortline.functions.bands import Bands
from cohortline.functions.expressions import with_exprs
from cohortline.functions.numeric import finite_or_null, indicator, is_binary
from cohortline.functions.split import HashSplit
from cohortline.operators.classifiers import (
    ForestSettings,
    Logistic,
    TrainingResult,
    fit_models,
    with_probability,
)
from cohortline.operators.features import drop_incomplete
from cohortline.operators.quantiles import bucket, exact_cuts
from cohortline.operators.reports import Measure, Report
from cohortline.sources.tables import (
    FLOATING_TYPES,
    Schema,
    conform_to_schema,
    require_columns,
)

TIER_COLUMN = "risk_tier"


@dataclass(frozen=True, kw_only=True)
class Study:
    """Configuration for a cohort study. Conditions and formulas are Spark SQL expressions.

    Attributes:
        key: Subject ID column. If the table has none, derive one with a formula such as
            ``xxhash64(age, bmi, ...)``; identical records then fall in the same split.
        schema: Input column names and types.
        stored_names: Mapping from declared to source column names, where they differ.
        bands: Derived categorical columns, each mapped to its source column and bands.
        flags: Derived 0/1 columns, each mapped to its condition.
        formulas: Other derived columns. These may reference the bands and flags.
        buckets: Quantile buckets for grouping reports, each mapped to its column and bucket count.
        reports: Exploratory reports.
        subgroups: Subgroups to profile, each mapped to its filter condition.
        subgroup_measures: Measures computed for each subgroup.
        summary_shares: Conditions reported as a proportion of all subjects in the final summary.
        features: Ordered feature columns.
        label: Binary (0/1) target column.
        probability: Name of the predicted probability column.
        split: Train/test split of the subjects.
        logistic: Logistic regression settings.
        forest: Settings for the random forest, whose predictions drive the tiers and the export.
        top_predictors: Number of top random forest features to rank.
        tiers: Bands that map the predicted probability to a risk tier.
        tier_measures: Measures computed for each risk tier.
        export: Columns to export from the scored test set.
    """

    key: str
    schema: Schema
    stored_names: Mapping[str, str] = field(default_factory=dict)
    bands: Mapping[str, tuple[str, Bands]] = field(default_factory=dict)
    flags: Mapping[str, str] = field(default_factory=dict)
    formulas: Mapping[str, str] = field(default_factory=dict)
    buckets: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    reports: Mapping[str, Report] = field(default_factory=dict)
    subgroups: Mapping[str, str] = field(default_factory=dict)
    subgroup_measures: Sequence[Measure] = (Measure("n", "count"),)
    summary_shares: Mapping[str, str] = field(default_factory=dict)
    features: Sequence[str]
    label: str
    probability: str = "probability"
    split: HashSplit
    logistic: Logistic
    forest: ForestSettings
    top_predictors: int = 10
    tiers: Bands
    tier_measures: Sequence[Measure] = (Measure("n", "count"),)
    export: Sequence[str]

    def __post_init__(self) -> None:
        columns = {*self.schema, *self.bands, *self.flags, *self.formulas}
        scored_columns = {*columns, self.probability, TIER_COLUMN}
        report_measures = [
            measure for report in self.reports.values() for measure in report.measures
        ]
        group_keys = [key for report in self.reports.values() for key in report.by]
        column_refs = [
            ([column for column, _ in self.bands.values()], self.schema),
            ([self.key, self.label, *self.features], columns),
            ([column for column, _ in self.buckets.values()], columns),
            (
                [measure.of for measure in (*report_measures, *self.subgroup_measures)],
                columns,
            ),
            (group_keys, {*columns, *self.buckets}),
            (
                [*self.export, *(measure.of for measure in self.tier_measures)],
                scored_columns,
            ),
        ]
        undeclared = {
            name
            for names, declared in column_refs
            for name in names
            if name and name not in declared
        }
        if undeclared:
            raise ValueError(
                f"the study uses undeclared columns: {', '.join(sorted(undeclared))}"
            )
        invalid_names = sorted(
            name for name in scored_columns if not name.isidentifier() or name[0] == "_"
        )
        if invalid_names:
            raise ValueError(
                f"give these columns plain names through stored_names: {invalid_names}"
            )
        if self.label in self.features:
            raise ValueError(f"the label {self.label} cannot also be a feature")

    @property
    def tier_report(self) -> Report:
        """Report of observed and predicted risk by tier."""
        return Report(self.tier_measures, by=[TIER_COLUMN])

    def load(self, raw_df: DataFrame) -> DataFrame:
        """Conform a raw table to the study schema and add the derived columns."""
        return self._load(raw_df, self.schema)

    def load_unlabelled(self, raw_df: DataFrame, key: str) -> DataFrame:
        """Like ``load``, but for scoring: no label is required and ``key`` may differ."""
        schema = {
            name: dtype for name, dtype in self.schema.items() if name != self.label
        }
        if key != self.key:
            require_columns(raw_df, [key])
            schema.pop(self.key, None)
            schema[key] = raw_df.select(key).dtypes[0][1]
        return self._load(raw_df, schema)

    def _load(self, raw_df: DataFrame, schema: Schema) -> DataFrame:
        rename_map = {
            source_name: name for name, source_name in self.stored_names.items()
        }
        renamed_df = raw_df.withColumnsRenamed(rename_map) if rename_map else raw_df
        return self.enrich(conform_to_schema(renamed_df, schema))

    def enrich(self, df: DataFrame) -> DataFrame:
        """Add the band, flag and formula columns. NaN and infinite formula results become null."""
        enriched_df = df.selectExpr(
            "*",
            *(
                f"{bands.label(column)} AS {name}"
                for name, (column, bands) in self.bands.items()
            ),
            *(
                f"{indicator(condition)} AS {name}"
                for name, condition in self.flags.items()
            ),
            *(f"{formula} AS {name}" for name, formula in self.formulas.items()),
        )
        float_columns = {
            name for name, dtype in enriched_df.dtypes if dtype in FLOATING_TYPES
        }
        finite_exprs = {
            name: finite_or_null(name)
            for name in self.formulas
            if name in float_columns
        }
        return with_exprs(enriched_df, finite_exprs)

    def with_buckets(self, cohort: DataFrame) -> DataFrame:
        """Compute the cohort's exact quantile boundaries and add the bucket columns."""
        return cohort.selectExpr(
            "*",
            *(
                f"{bucket(column, exact_cuts(cohort, column, num_buckets))} AS {name}"
                for name, (column, num_buckets) in self.buckets.items()
            ),
        )

    def training_rows(self, cohort: DataFrame) -> DataFrame:
        """Return the training set rows with complete features and a 0/1 label."""
        return self._usable(cohort.filter(self.split.is_train(self.key)))

    def held_out_rows(self, cohort: DataFrame) -> DataFrame:
        """Return the test set rows with complete features and a 0/1 label."""
        return self._usable(cohort.filter(f"NOT {self.split.is_train(self.key)}"))

    def _usable(self, cohort: DataFrame) -> DataFrame:
        return drop_incomplete(cohort.filter(is_binary(self.label)), self.features)

    def fit(
        self, cohort: DataFrame, *settings: Logistic | ForestSettings
    ) -> TrainingResult:
        """Fit the models and their feature scaling on the training set only."""
        train_df = self.training_rows(cohort)
        if forest_settings := [
            setting for setting in settings if isinstance(setting, ForestSettings)
        ]:
            train_df = forest_settings[0].arrange(train_df, self.key)
        return fit_models(train_df, self.features, self.label, settings)

    def fit_forest(self, cohort: DataFrame) -> PipelineModel:
        """Fit the study's random forest."""
        return self.fit(cohort, self.forest).models[0]

    def score(self, cohort: DataFrame, model: PipelineModel) -> DataFrame:
        """Add the predicted probability and risk tier; both are null if a feature is missing."""
        scored_df = with_probability(cohort, model, self.probability)
        return with_exprs(scored_df, {TIER_COLUMN: self.tiers.label(self.probability)})
