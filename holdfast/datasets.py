"""Customer dataset definitions: schemas, source field names and column roles."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A single field in a customer schema.

    `column` is its name in tables and `name` is its case-sensitive name in files and payloads.
    `type` is the Spark type: bigint, double or string.
    """

    column: str
    name: str
    type: str

    @property
    def is_text(self) -> bool:
        return self.type == "string"


@dataclass(frozen=True)
class Dataset:
    """A customer table definition. All fields except the identifiers and label are features."""

    number: int
    name: str
    fields: tuple[Field, ...]
    delivered_as: str
    key: str = "customer_id"
    identifiers: tuple[str, ...] = ("customer_id",)
    label: str = "churn"
    outlier_column: str = "tenure"

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def header(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def unlabelled_header(self) -> list[str]:
        return [field.name for field in self.fields if field.column != self.label]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.type}" for field in self.fields)

    @property
    def feature_fields(self) -> list[Field]:
        non_feature_columns = {*self.identifiers, self.label}
        return [
            field for field in self.fields if field.column not in non_feature_columns
        ]

    @property
    def features(self) -> list[str]:
        return [field.column for field in self.feature_fields]

    @property
    def text_features(self) -> list[str]:
        return self._features_of("string")

    @property
    def numeric_features(self) -> list[str]:
        return self._features_of("bigint", "double")

    @property
    def continuous_features(self) -> list[str]:
        return self._features_of("double")

    @property
    def discrete_features(self) -> list[str]:
        return self._features_of("bigint", "string")

    def field(self, column: str) -> Field:
        for field in self.fields:
            if field.column == column:
                return field
        raise ValueError(f"the {self.name} dataset has no column {column!r}")

    def _features_of(self, *types: str) -> list[str]:
        return [field.column for field in self.feature_fields if field.type in types]


# E-commerce customer accounts. Fields follow the column order of the source workbooks.
SHOP = Dataset(
    number=1,
    name="shop",
    delivered_as="xlsx",
    fields=(
        Field("customer_id", "CustomerID", "bigint"),
        Field("churn", "Churn", "bigint"),
        Field("tenure", "Tenure", "double"),
        Field("preferred_login_device", "PreferredLoginDevice", "string"),
        Field("city_tier", "CityTier", "bigint"),
        Field("warehouse_to_home", "WarehouseToHome", "double"),
        Field("preferred_payment_mode", "PreferredPaymentMode", "string"),
        Field("gender", "Gender", "string"),
        Field("hour_spend_on_app", "HourSpendOnApp", "double"),
        Field("number_of_device_registered", "NumberOfDeviceRegistered", "bigint"),
        Field("prefered_order_cat", "PreferedOrderCat", "string"),
        Field("satisfaction_score", "SatisfactionScore", "bigint"),
        Field("marital_status", "MaritalStatus", "string"),
        Field("number_of_address", "NumberOfAddress", "bigint"),
        Field("complain", "Complain", "bigint"),
        Field(
            "order_amount_hike_from_last_year", "OrderAmountHikeFromlastYear", "double"
        ),
        Field("coupon_used", "CouponUsed", "double"),
        Field("order_count", "OrderCount", "double"),
        Field("day_since_last_order", "DaySinceLastOrder", "double"),
        Field("cashback_amount", "CashbackAmount", "double"),
    ),
)

# Monthly telco extracts. Fields follow the column order of the source CSV files.
TELCO = Dataset(
    number=2,
    name="telco",
    delivered_as="csv",
    identifiers=("updated_at", "customer_id"),
    fields=(
        Field("updated_at", "UpdatedAt", "bigint"),
        Field("customer_id", "customerID", "bigint"),
        Field("gender", "gender", "string"),
        Field("senior_citizen", "SeniorCitizen", "string"),
        Field("partner", "Partner", "string"),
        Field("tenure", "tenure", "bigint"),
        Field("phone_service", "PhoneService", "string"),
        Field("streaming_tv", "StreamingTV", "string"),
        Field("internet_service", "InternetService", "string"),
        Field("paperless_billing", "PaperlessBilling", "string"),
        Field("monthly_charges", "MonthlyCharges", "double"),
        Field("total_charges", "TotalCharges", "double"),
        Field("churn", "Churn", "string"),
    ),
)

DATASETS = (SHOP, TELCO)


def find_dataset(name_or_number: str | int) -> Dataset:
    """Look up a dataset by name or number."""
    for dataset in DATASETS:
        if str(name_or_number) in (dataset.name, str(dataset.number)):
            return dataset
    choices = ", ".join(f"{dataset.name} ({dataset.number})" for dataset in DATASETS)
    raise ValueError(f"unknown dataset {name_or_number!r}; expected one of {choices}")
