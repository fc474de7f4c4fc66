"""Parse a study definition from TOML. See ``hypertension.toml`` for a complete example."""

import tomllib
from collections.abc import Mapping, Sequence
from typing import Any

from cohortline.functions.bands import Bands
from cohortline.functions.split import HashSplit
from cohortline.operators.classifiers import ForestSettings, Logistic
from cohortline.operators.reports import Measure, Report
from cohortline.study.spec import Study


def study_from_toml(toml_text: str) -> Study:
    """Parse TOML text into a ``Study``, mapping top-level keys to its attributes."""
    settings = tomllib.loads(toml_text)
    section_types = {
        "split": HashSplit,
        "logistic": Logistic,
        "forest": ForestSettings,
        "tiers": Bands,
    }
    subtable_parsers = {
        "bands": _parse_bands,
        "buckets": _parse_buckets,
        "reports": _parse_report,
    }
    for key, value in settings.items():
        if key in section_types:
            settings[key] = section_types[key](**value)
        elif key in subtable_parsers:
            settings[key] = {
                name: subtable_parsers[key](**table) for name, table in value.items()
            }
        elif key.endswith("_measures"):
            settings[key] = _parse_measures(value)
    return Study(**settings)


def _parse_bands(of: str, **bands: Any) -> tuple[str, Bands]:
    return of, Bands(**bands)


def _parse_buckets(of: str, count: int) -> tuple[str, int]:
    return of, count


def _parse_report(measures: Sequence[Mapping[str, Any]], **options: Any) -> Report:
    return Report(_parse_measures(measures), **options)


def _parse_measures(tables: Sequence[Mapping[str, Any]]) -> list[Measure]:
    return [Measure(**table) for table in tables]
