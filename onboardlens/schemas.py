"""Fixed schemas of the raw and warehouse tables, and the default funnel steps."""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "app_users": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("signup_at", TS),
        T.StructField("country", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("marketing_channel", T.StringType()),
    ]),
    "kyc_checks": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("kyc_started_at", TS),
        T.StructField("kyc_completed_at", TS),
        T.StructField("kyc_status", T.StringType()),
    ]),
    "card_activations": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("card_activated_at", TS),
        T.StructField("card_type", T.StringType()),
    ]),
    "account_transactions": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("transaction_time", TS),
        T.StructField("amount_eur", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("merchant_country", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
    ]),
    "funnel_events": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("step_order", T.IntegerType()),
        T.StructField("step_name", T.StringType()),
        T.StructField("event_time", TS),
    ]),
    "funnel_steps": T.StructType([
        T.StructField("step_order", T.IntegerType()),
        T.StructField("step_name", T.StringType()),
    ]),
    "csv_drop_lines": T.StructType([
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
}

#: The five raw tables of the warehouse build, in build order.
RAW_TABLES = ("app_users", "kyc_checks", "card_activations", "account_transactions",
              "funnel_events")

#: Short file names of the raw tables in CSV drops and exports.
CSV_KIND_OF_TABLE = {
    "app_users": "users",
    "kyc_checks": "kyc",
    "card_activations": "cards",
    "account_transactions": "transactions",
    "funnel_events": "funnel_events",
}
TABLE_OF_CSV_KIND = {kind: table for table, kind in CSV_KIND_OF_TABLE.items()}

#: The known onboarding steps, in order; used when no step table is given.
DEFAULT_STEPS = (
    (1, "VIEWED_SIGNUP"),
    (2, "STARTED_REGISTRATION"),
    (3, "KYC_COMPLETED"),
    (4, "CARD_ACTIVATED"),
    (5, "FIRST_TOPUP"),
)

DIM_USERS_COLUMNS = (
    "user_id", "signup_at", "country", "device", "marketing_channel",
    "first_kyc_started_at", "first_kyc_completed_at", "kyc_status", "has_kyc_approved",
    "card_activated_at", "card_type", "has_card_activated",
    "first_transaction_at", "total_transactions", "total_amount_eur", "has_topup",
    "time_to_kyc_hours", "time_kyc_to_card_hours", "time_card_to_first_tx_hours",
)

FCT_TRANSACTIONS_COLUMNS = (
    "user_id", "transaction_time", "amount_eur", "category", "merchant_country",
    "transaction_type", "transaction_date", "transaction_hour",
)

FCT_FUNNEL_COLUMNS = ("user_id", "step_order", "step_name", "event_time")
