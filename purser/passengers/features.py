"""Passenger features and constant imputation. All are projections, so they support streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from purser.functions.flags import flag, membership_flags, range_flags, translate
from purser.functions.numeric import bucket, nan_to_null
from purser.functions.text import extract_run_before
from purser.operators.encode import VectorLayout, Vocabularies, is_unseen
from purser.passengers.rules import (
    CATEGORICAL_COLUMNS,
    FAMILY_BANDS,
    CONTINUOUS_COLUMNS,
    TITLES_BY_FLAG,
    FeatureRules,
)
from purser.passengers.tables import LABEL, has_valid_label

_DEFAULT_RULES = FeatureRules()

DERIVED_COLUMNS = (
    "surname",
    "salutation",
    *TITLES_BY_FLAG,
    "total_fam_size",
    *FAMILY_BANDS,
    "child",
    "mother",
)


def surname(char_class: str = r"[\w ']") -> Column:
    """Extract the words before a name's comma. The default is ASCII-only and stops at a hyphen."""
    return extract_run_before("name", char_class, ",")


def salutation() -> Column:
    """Extract the first ASCII word followed by a dot in a name, such as Mr in 'Orr, Mr. Al'."""
    return extract_run_before("name", r"\w", "[.]")


def with_salutation(passengers: DataFrame) -> DataFrame:
    """Add ``salutation``. A no-op if that column has already replaced ``name``."""
    if "name" not in passengers.columns and "salutation" in passengers.columns:
        return passengers
    return passengers.withColumn("salutation", salutation())


def title_flag_name() -> Column:
    """Map the salutation to the name of its title flag, or null if it has none."""
    flag_by_title = {
        title: name for name, titles in TITLES_BY_FLAG.items() for title in titles
    }
    return translate(F.col("salutation"), flag_by_title)


def family_size() -> Column:
    return F.col("sibsp").cast("bigint") + F.col("parch") + 1


def in_family_band(band: str) -> Column:
    return family_size().between(*FAMILY_BANDS[band])


def is_child(rules: FeatureRules = _DEFAULT_RULES) -> Column:
    return nan_to_null("age") <= rules.child_up_to_age


def fare_bucket(rules: FeatureRules = _DEFAULT_RULES) -> Column:
    """Return the fare's bucket index, 0 to 6, or null for a missing or negative fare."""
    return bucket("fare", rules.fare_edges)


def with_features(
    passengers: DataFrame, rules: FeatureRules = _DEFAULT_RULES
) -> DataFrame:
    """Add the salutation, title flags, family size, family size flags, ``child`` and ``mother``.

    Call this before imputing ages: a passenger of unknown age is neither a child nor a mother.
    """
    title_flags = membership_flags(F.col("salutation"), rules.title_flags)
    is_mother = (
        (F.col("sex") == "female")
        & (F.col("parch") > 0)
        & (nan_to_null("age") > rules.mother_above_age)
        & (title_flags["miss"] == 0)
    )
    return with_salutation(passengers).withColumns(
        {
            **title_flags,
            "total_fam_size": family_size(),
            **range_flags(family_size(), rules.family_bands),
            "child": flag(is_child(rules)),
            "mother": flag(is_mother),
        }
    )


def fill_port(passengers: DataFrame, rules: FeatureRules = _DEFAULT_RULES) -> DataFrame:
    return passengers.fillna({"embarked": rules.port_fill})


def fill_fare(
    passengers: DataFrame, dataset: str, rules: FeatureRules = _DEFAULT_RULES
) -> DataFrame:
    fill_value = F.lit(rules.fare_fills[dataset])
    return passengers.withColumn("fare", F.coalesce(nan_to_null("fare"), fill_value))


def fill_age(
    passengers: DataFrame, age_by_salutation: Mapping[str, float]
) -> DataFrame:
    """Impute missing ages by salutation in one projection, using null for unmapped salutations."""
    fill_value = translate(F.col("salutation"), age_by_salutation)
    return passengers.withColumn("age", F.coalesce(nan_to_null("age"), fill_value))


def prepare(
    passengers: DataFrame, dataset: str, rules: FeatureRules = _DEFAULT_RULES
) -> DataFrame:
    """Derive features, apply the dataset's fill values and bucket the fare. Keeps every row."""
    filled = fill_fare(
        fill_port(with_features(passengers, rules), rules), dataset, rules
    )
    return fill_age(filled, rules.age_fills[dataset]).withColumn(
        "fare_bucket", fare_bucket(rules)
    )


def build_vector_layout(
    vocabularies: Vocabularies, rules: FeatureRules = _DEFAULT_RULES
) -> VectorLayout:
    """Build the feature vector layout, which has 23 slots given two sexes and three ports."""
    nominal_sizes = {"fare_bucket": len(rules.fare_edges)}
    return VectorLayout(rules.inputs, vocabularies, nominal_sizes, CONTINUOUS_COLUMNS)


def input_validation_errors() -> dict[str, Column]:
    """Return, per column, why a prepared and indexed row cannot be encoded, or null if valid."""
    columns = ("pclass", "sex", "age", "sibsp", "parch", "fare", "embarked")
    errors = {name: F.when(F.col(name).isNull(), "missing") for name in columns}
    errors["fare"] = errors["fare"].when(F.col("fare") < 0, "negative")
    for name in CATEGORICAL_COLUMNS:
        errors[name] = errors[name].when(is_unseen(name), "unseen")
    return errors


def label_validation_errors() -> dict[str, Column]:
    """Return the label check for training rows, in the format of ``input_validation_errors``."""
    return {LABEL: F.when(has_valid_label(), None).otherwise("label")}


def binned_features() -> dict[str, Column]:
    """Return the low-cardinality features used in reports, computed without imputation."""
    family_band = (
        F.when(in_family_band("singleton"), "singleton")
        .when(in_family_band("small_fam"), "small")
        .when(in_family_band("large_fam"), "large")
    )
    return {
        "pclass": F.col("pclass"),
        "sex": F.col("sex"),
        "embarked": F.col("embarked"),
        "family": family_band,
        "child": flag(is_child()),
        "fare_bucket": fare_bucket(),
    }
