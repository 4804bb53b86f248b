"""The 68 account features, built with one conditional aggregation per source table followed by one join."""

from holdfast.operators.features.accounts import account_features
from holdfast.operators.features.billing import billing_features
from holdfast.operators.features.support import support_features
from holdfast.operators.features.table import feature_table, with_interactions
from holdfast.operators.features.usage import (
    first_deliveries,
    usage_features,
    usage_with_accounts,
)

__all__ = [
    "account_features",
    "billing_features",
    "feature_table",
    "first_deliveries",
    "support_features",
    "usage_features",
    "usage_with_accounts",
    "with_interactions",
]
