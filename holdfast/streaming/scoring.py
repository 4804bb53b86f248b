"""Streaming jobs that score feature rows and requests and track the latest score per account."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from holdfast.functions.risk import bulk_risk_level
from holdfast.models.churn_model import ChurnModel
from holdfast.models.serving import PREDICTIONS_SCHEMA, predictions
from holdfast.operators.portfolio import latest_scores
from holdfast.operators.requests import (
    aggregate_daily_counts,
    parse_requests,
    score_customers,
)
from holdfast.schemas import ACCOUNT, TABLES
from holdfast.sources.merged_table import MergedTable, sum_by_key
from holdfast.storage import Folder
from holdfast.streaming.job import StreamJob, deduplicate_stream


class RowScoring(StreamJob):
    """Appends one prediction per `row_id` to a Parquet table, exactly once."""

    reads = "incoming_features"

    def __init__(self, folder: Folder, model: ChurnModel):
        super().__init__(folder)
        self.model = model

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Duplicates get identical scores, so deduplicate after scoring to shuffle six columns instead of seventy.
        scored_df = deduplicate_stream(predictions(stream_df, self.model), "row_id")
        return scored_df.writeStream.format("parquet").option(
            "path", (self.folder / "predictions").path
        )

    def result(self) -> DataFrame:
        return (self.folder / "predictions").read_or_empty(PREDICTIONS_SCHEMA)


class RequestCounts(StreamJob):
    """Scores JSON requests and maintains counts by request date, including late and invalid requests."""

    reads = "score_requests"
    COLUMNS = {
        "request_date": "date",
        **dict.fromkeys(
            ["request_count", "rejected_count", "total_customers", "high_risk_count"],
            "bigint",
        ),
    }

    def __init__(self, folder: Folder, model: ChurnModel):
        super().__init__(folder)
        self.model = model
        self._counts = MergedTable(
            folder / "daily_counts", self.COLUMNS, sum_by_key("request_date")
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return deduplicate_stream(stream_df, "request_id").writeStream.foreachBatch(
            self.process
        )

    def process(self, requests_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(
            batch_id,
            aggregate_daily_counts(
                score_customers(parse_requests(requests_df), self.model)
            ),
        )

    def result(self) -> DataFrame:
        return self._counts.read()


class CurrentRisk(StreamJob):
    """Maintains the latest score per known account. The upsert is idempotent, so no streaming state is needed."""

    reads = "score_log"
    COLUMNS = {
        ACCOUNT: "string",
        "industry": "string",
        "plan_tier": "string",
        **TABLES["score_log"],
    }

    def __init__(self, folder: Folder, accounts: DataFrame):
        super().__init__(folder)
        self.accounts = accounts.select(ACCOUNT, "industry", "plan_tier")
        self._risk = MergedTable(folder / "current_risk", self.COLUMNS, latest_scores)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.process)

    def process(self, scores_df: DataFrame, batch_id: int) -> None:
        self._risk.upsert(
            batch_id, latest_scores(scores_df).join(self.accounts, ACCOUNT)
        )

    def result(self) -> DataFrame:
        return self._risk.read().withColumn("risk_level", bulk_risk_level("score"))
