"""Features derived directly from the accounts table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.encoding import flag, one_hot, ordinal_encode
from holdfast.functions.periods import days_since
from holdfast.schemas import ACCOUNT, INDUSTRY_FLAGS, LABEL, PLAN_TIERS, REFERRAL_FLAGS
from holdfast.settings import Horizon

# Maximum tenure of a new customer and minimum tenure of an established one, in days (both inclusive).
NEW_ACCOUNT_TENURE_DAYS = 90
ESTABLISHED_ACCOUNT_TENURE_DAYS = 365


def account_features(accounts: DataFrame, horizon: Horizon = Horizon()) -> DataFrame:
    """Return account size, tenure, encoded plan tier, industry and referral flags, and the 0/1 label. Unknown values stay null."""
    tenure = days_since("signup_date", horizon)
    return accounts.select(
        ACCOUNT,
        "seats",
        F.col("is_trial").cast("int"),
        F.col(LABEL).cast("int"),
        tenure.alias("tenure_days"),
        flag(tenure <= NEW_ACCOUNT_TENURE_DAYS).alias("is_new_customer"),
        flag(tenure >= ESTABLISHED_ACCOUNT_TENURE_DAYS).alias("is_established"),
        ordinal_encode("plan_tier", PLAN_TIERS).alias("plan_tier_encoded"),
        *one_hot("industry", INDUSTRY_FLAGS),
        *one_hot("referral_source", REFERRAL_FLAGS),
    )
