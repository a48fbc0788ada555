"""Column specifications for labelled tables, and defaults shared by all jobs."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

SEED = 42
TEST_SHARE = 0.2
CV_FOLDS = 5
# Minimum test AUC (inclusive) for a model to be accepted.
AUC_GATE = 0.75
# A loan is approved when its repayment probability is strictly above this threshold.
APPROVAL_CUTOFF = 0.5


@dataclass(frozen=True)
class TableSpec:
    """The roles of a table's columns, identified by their cleaned names.

    Attributes:
        id_column: integer row key; lower ids are earlier rows.
        features: predictors, in the order that models and reports use.
        continuous: the continuous features. The others are categorical codes.
        target: the binary outcome; 1 is a good loan and the positive class.
        allowed_codes: the valid values of each categorical feature.
        renames: raw name to cleaned name. If a column has several raw names, the last is canonical.
        junk: raw columns that are dropped when present.
    """

    id_column: str
    features: tuple[str, ...]
    continuous: tuple[str, ...]
    target: str
    allowed_codes: Mapping[str, tuple[int, ...]] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    junk: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        column_names = (self.id_column, *self.columns)
        if not self.features or len(set(column_names)) != len(column_names):
            raise ValueError(
                "a table needs an id, a target and features, all named differently"
            )
        unknown = {*self.continuous, *self.allowed_codes} - set(self.features)
        if unknown:
            raise ValueError(
                f"roles are given for columns that are no features: {sorted(unknown)}"
            )

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Parse a spec from a JSON object whose keys are the attribute names."""

        def lists_to_tuples(obj: dict) -> dict:
            return {k: tuple(v) if isinstance(v, list) else v for k, v in obj.items()}

        return cls(**json.loads(text, object_hook=lists_to_tuples))

    @property
    def coded(self) -> tuple[str, ...]:
        """The categorical (non-continuous) features, in feature order."""
        return tuple(name for name in self.features if name not in self.continuous)

    @property
    def columns(self) -> tuple[str, ...]:
        """The features followed by the target, which together form the deduplication key."""
        return (*self.features, self.target)

    @property
    def raw_columns(self) -> tuple[str, ...]:
        """The canonical raw names of ``columns``."""
        clean_to_raw = {clean: raw for raw, clean in self.renames.items()}
        return tuple(clean_to_raw.get(name, name) for name in self.columns)

    @property
    def other_raw_names(self) -> dict[str, str]:
        """A mapping from each raw column alias to its canonical raw name."""
        clean_to_raw = {clean: raw for raw, clean in self.renames.items()}
        return {
            raw: clean_to_raw[clean]
            for raw, clean in self.renames.items()
            if raw != clean_to_raw[clean]
        }

    def within(self, column_names: Iterable[str]) -> TableSpec:
        """Return a copy restricted to the features among the given raw or cleaned column names."""
        present = {self.renames.get(name, name) for name in column_names}
        if self.target not in present:
            raise ValueError(f"the target column {self.target} is absent")
        return replace(
            self,
            features=tuple(name for name in self.features if name in present),
            continuous=tuple(name for name in self.continuous if name in present),
            allowed_codes={
                c: codes for c, codes in self.allowed_codes.items() if c in present
            },
        )

    def with_continuous(self, *names: str) -> TableSpec:
        """Return a copy with the given continuous features appended."""
        return replace(
            self, features=self.features + names, continuous=self.continuous + names
        )


# Raw to cleaned names of the loan columns: the 20 features in order, then the target.
_LOAN_COLUMN_RENAMES = {
    "laufkont": "checking_account",
    "laufzeit": "duration",
    "moral": "credit_history",
    "verw": "purpose",
    "hoehe": "amount",
    "sparkont": "savings_account",
    "beszeit": "employment_duration",
    "rate": "installment_rate",
    "famges": "personal_status",
    "buerge": "other_debtors",
    "wohnzeit": "residence_duration",
    "verm": "property",
    "lebensalter": "age",
    "weitkred": "other_installment_plans",
    "wohn": "housing",
    "bishkred": "existing_credits",
    "beruf": "job",
    "pers": "dependents",
    "telef": "telephone",
    "gastarb": "foreign_worker",
    "kredit": "credit_risk",
}

# The category codes that the application form allows. Purpose 7 is not in use.
_LOAN_CODES = {
    "checking_account": (1, 2, 3, 4),
    "credit_history": (0, 1, 2, 3, 4),
    "purpose": (0, 1, 2, 3, 4, 5, 6, 8, 9, 10),
    "savings_account": (1, 2, 3, 4, 5),
    "employment_duration": (1, 2, 3, 4, 5),
    "personal_status": (1, 2, 3, 4),
    "other_debtors": (1, 2, 3),
    "property": (1, 2, 3, 4),
    "other_installment_plans": (1, 2, 3),
    "housing": (1, 2, 3),
    "job": (1, 2, 3, 4),
    "dependents": (1, 2),
    "telephone": (1, 2),
    "foreign_worker": (1, 2),
}

LOANS = TableSpec(
    id_column="loan_id",
    features=tuple(_LOAN_COLUMN_RENAMES.values())[:-1],
    continuous=(
        "duration",
        "amount",
        "installment_rate",
        "residence_duration",
        "age",
        "existing_credits",
    ),
    target="credit_risk",
    allowed_codes=_LOAN_CODES,
)

APPLICATIONS = replace(
    LOANS,
    id_column="row_id",
    # Some extracts use a shorter alias for the age column.
    renames={"alter": "age", **_LOAN_COLUMN_RENAMES},
    junk=("mixed_type_col",),
)
