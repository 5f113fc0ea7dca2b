"""Constants for passenger feature engineering and imputation."""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

LABELLED, UNLABELLED = "labelled", "unlabelled"

TRAVEL_CLASSES = (1, 2, 3)

# The salutations that set each title flag. Matching is exact and case-sensitive.
TITLES_BY_FLAG = {
    "mil": ("Col", "Major", "Capt"),
    "doc": ("Dr",),
    "rev": ("Rev",),
    "nob": (
        "Sir",
        "Countess",
        "Count",
        "Duke",
        "Duchess",
        "Jonkheer",
        "Don",
        "Dona",
        "Lord",
        "Lady",
        "Earl",
        "Baron",
    ),
    "mr": ("Mr",),
    "mrs": ("Mrs", "Mme"),
    "miss": ("Miss", "Ms", "Mlle"),
    "mstr": ("Master",),
}

# The family size range for each flag. Sizes include the passenger.
FAMILY_BANDS = {"singleton": (1, 1), "small_fam": (2, 4), "large_fam": (5, math.inf)}

# Age thresholds in years. The ranges overlap, so a passenger can be both a child and a mother.
MAX_CHILD_AGE = 18
MOTHER_AGE_THRESHOLD = 15

# Manually chosen fill values. Fares and ages differ by dataset, and ages also by salutation.
PORT_FILL = "C"
FARE_FILLS = {LABELLED: None, UNLABELLED: 10.5}
AGE_FILLS = {
    LABELLED: {"Mr": 30.0, "Miss": 21.0, "Master": 3.0, "Mrs": 35.0, "Dr": 44.0},
    UNLABELLED: {"Mr": 28.5, "Miss": 22.0, "Master": 7.0, "Mrs": 36.0, "Ms": 36.0},
}

# The lower edges of the seven fare buckets.
FARE_BUCKET_EDGES = (0, 10, 20, 30, 40, 60, 120)


@dataclass(frozen=True)
class FeatureRules:
    """Bundles the constants above, so a saved pipeline retains the values it was fitted with."""

    title_flags: Mapping[str, Sequence[str]] = field(
        default_factory=TITLES_BY_FLAG.copy
    )
    family_bands: Mapping[str, Sequence[float]] = field(
        default_factory=FAMILY_BANDS.copy
    )
    child_up_to_age: float = MAX_CHILD_AGE
    mother_above_age: float = MOTHER_AGE_THRESHOLD
    port_fill: str = PORT_FILL
    fare_fills: Mapping[str, float | None] = field(default_factory=FARE_FILLS.copy)
    age_fills: Mapping[str, Mapping[str, float]] = field(default_factory=AGE_FILLS.copy)
    fare_edges: Sequence[float] = FARE_BUCKET_EDGES

    @property
    def inputs(self) -> tuple[str, ...]:
        """The model's input columns, in feature vector order."""
        family_columns = (
            "total_fam_size",
            *self.family_bands,
            "child",
            "mother",
            "sibsp",
            "parch",
        )
        other_columns = ("embarked", "age", "fare", "fare_bucket")
        return ("pclass", "sex", *self.title_flags, *family_columns, *other_columns)


INPUT_COLUMNS = FeatureRules().inputs
CATEGORICAL_COLUMNS = ("sex", "embarked")
CONTINUOUS_COLUMNS = ("age", "fare")

# PassengerImputer treats values outside these ranges as missing.
VALID_RANGES = {
    "pclass": (min(TRAVEL_CLASSES), max(TRAVEL_CLASSES)),
    "sibsp": (0, 20),
    "parch": (0, 20),
    "age": (0, 120),
    "fare": (0, sys.float_info.max),
}
