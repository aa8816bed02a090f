"""Model input specs and customer feature definitions: names, order, types and valid values."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass

from lapsewatch.errors import MissingFeatures


@dataclass(frozen=True)
class Feature:
    """A categorical feature with its valid values, or a numeric feature with its inclusive range."""

    name: str
    domain: tuple[str, ...] = ()
    limits: tuple[int, int] | None = None
    whole: bool = False
    alias: str | None = None

    @property
    def column(self) -> str:
        """The column name in conformed tables; files, request bodies and reports use ``name``."""
        return self.alias or self.name.lower()

    @property
    def is_category(self) -> bool:
        return self.limits is None

    @property
    def sql_type(self) -> str:
        if self.is_category:
            return "string"
        return "int" if self.whole else "double"


@dataclass(frozen=True)
class FeatureSpec:
    """A table's id column and its features in model order. Saved with every model trained from it."""

    id_column: str
    features: tuple[Feature, ...]

    @classmethod
    def of(
        cls, id_column: str, features: Sequence[str], categories: Collection[str] = ()
    ) -> FeatureSpec:
        """Build a spec for an arbitrary table. Features not listed in ``categories`` are treated as numeric.

        Any column name is allowed, because expressions reference each feature only by a generated alias.
        """
        if not features or len({name.lower() for name in features}) < len(features):
            raise ValueError("a model needs one or more features, each named once")
        if unknown_categories := sorted(set(categories) - set(features)):
            raise ValueError(
                f"the categories {', '.join(unknown_categories)} are not among the features"
            )
        limits = {
            name: None if name in categories else (-math.inf, math.inf)
            for name in features
        }
        aliased_features = (
            Feature(name, limits=limits[name], alias=f"_feature_{i}")
            for i, name in enumerate(features)
        )
        return cls(id_column, tuple(aliased_features))

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(feature.name for feature in self.features)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(feature.column for feature in self.features)

    @property
    def categories(self) -> tuple[Feature, ...]:
        return tuple(feature for feature in self.features if feature.is_category)

    @property
    def numerics(self) -> tuple[Feature, ...]:
        return tuple(feature for feature in self.features if not feature.is_category)

    def require(self, columns: Iterable[str]) -> None:
        """Raise ``MissingFeatures`` unless every feature is in ``columns``, by name or alias."""
        present = {column.lower() for column in columns}
        if missing := [
            feature.name
            for feature in self.features
            if present.isdisjoint({feature.name.lower(), feature.column})
        ]:
            raise MissingFeatures(f"the table lacks {', '.join(missing)}")


UNKNOWN = "Unknown"

# The 19 telecom features in model order, with their valid values.
YES_NO = ("Yes", "No")
ADD_ON_VALUES = ("Yes", "No", "No internet service")
CONTRACTS = ("Month-to-month", "One year", "Two year")
PAYMENT_METHODS = (
    "Electronic check",
    "Mailed check",
    "Bank transfer (automatic)",
    "Credit card (automatic)",
)
FEATURES = (
    Feature("gender", ("Male", "Female")),
    Feature("SeniorCitizen", limits=(0, 1), whole=True),
    Feature("Partner", YES_NO),
    Feature("Dependents", YES_NO),
    Feature("tenure", limits=(0, 120), whole=True),
    Feature("PhoneService", YES_NO),
    Feature("MultipleLines", ("Yes", "No", "No phone service")),
    Feature("InternetService", ("DSL", "Fiber optic", "No")),
    Feature("OnlineSecurity", ADD_ON_VALUES),
    Feature("OnlineBackup", ADD_ON_VALUES),
    Feature("DeviceProtection", ADD_ON_VALUES),
    Feature("TechSupport", ADD_ON_VALUES),
    Feature("StreamingTV", ADD_ON_VALUES),
    Feature("StreamingMovies", ADD_ON_VALUES),
    Feature("Contract", CONTRACTS),
    Feature("PaperlessBilling", YES_NO),
    Feature("PaymentMethod", PAYMENT_METHODS),
    Feature("MonthlyCharges", limits=(0, 500)),
    Feature("TotalCharges", limits=(0, 100_000)),
)

TELECOM_SPEC = FeatureSpec("id", FEATURES)

CATEGORIES = TELECOM_SPEC.categories
NUMERICS = TELECOM_SPEC.numerics
FEATURE_NAMES = TELECOM_SPEC.names
FEATURE_COLUMNS = TELECOM_SPEC.columns
ADD_ON_COLUMNS = tuple(
    feature.column for feature in FEATURES if feature.domain == ADD_ON_VALUES
)
FEATURES_BY_COLUMN = {feature.column: feature for feature in FEATURES}

TYPED_FEATURES_DDL = ", ".join(
    f"{feature.column} {feature.sql_type}" for feature in FEATURES
)
DOUBLE_FEATURES_DDL = ", ".join(f"{column} double" for column in FEATURE_COLUMNS)
