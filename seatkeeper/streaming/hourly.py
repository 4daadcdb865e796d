"""Streams that compute their results per engine and clock hour."""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.times import HOUR, MILLISECOND
from seatkeeper.operators import attribution, logs
from seatkeeper.operators.joins import semi_join, anti_join
from seatkeeper.sources.files import collect_partition_values
from seatkeeper.sources.snapshots import SnapshotTable
from seatkeeper.streaming.base import Stream
from seatkeeper.streaming.journal import Journal, get_new_keys

_GROUP_KEY = ("engine_id", "hour_start")


class HourlyStream(Stream):
    """Recomputes only the (engine, hour) groups with new facts and overwrites only those hours.

    The journal is partitioned by day. A filter on the batch's hours is pushed down to the scan,
    so files that contain only other hours are skipped using their Parquet statistics.
    """

    @property
    @abstractmethod
    def table(self) -> SnapshotTable:
        """The result table, partitioned by ``hour``, an integer such as 2024013021."""

    @abstractmethod
    def derive(self, facts: DataFrame) -> DataFrame:
        """Compute the results of (engine, hour) groups from all of their deduplicated facts."""

    def store(self, batch_df: DataFrame, label: str) -> None:
        if self.table.labelled(label):
            return
        hour = F.date_format("hour_start", "yyyyMMddHH").cast("long")
        batch_df = batch_df.withColumns({"hour": hour, "day": F.to_date("hour_start")})
        journal = Journal(self.folder / "journal", batch_df.schema)
        facts = journal.read(journal.append(batch_df, label))
        snapshot = self.table.latest()
        if snapshot is None:
            self.table.replace(label, self._results(facts))
            return
        batch_hours = collect_partition_values(
            facts.filter(F.col("batch") == label), "hour"
        )
        facts = facts.filter(F.col("hour").isin(batch_hours))
        new_facts = get_new_keys(facts, label, batch_df.columns)
        changed_groups = session.checkpoint(
            new_facts.select(*_GROUP_KEY, "hour").distinct()
        )
        changed_hours = collect_partition_values(changed_groups, "hour")
        unchanged_df = anti_join(
            self.table.read(snapshot, changed_hours), changed_groups, _GROUP_KEY
        )
        recomputed_df = self._results(
            semi_join(facts, changed_groups, _GROUP_KEY)
        ).select(unchanged_df.columns)
        self.table.replace(
            label, unchanged_df.unionByName(recomputed_df), changed_hours
        )

    def _results(self, facts: DataFrame) -> DataFrame:
        result_df = self.derive(facts.drop("day", "batch").distinct())
        return result_df.withColumn("day", F.to_date("hour_start"))


class EngineActivity(HourlyStream):
    """Maintains exact counts of queries, distinct users and errors per engine and hour."""

    name = "engine_activity"

    @property
    def table(self) -> SnapshotTable:
        return self.outputs.engine_activity

    def transform(self, df: DataFrame) -> DataFrame:
        return logs.get_user_queries(df, self.run.service).select(
            "insert_id",
            "user_email",
            F.col("severity").eqNullSafe("ERROR").alias("is_error"),
            "engine_id",
            F.date_trunc("hour", "log_time").alias("hour_start"),
        )

    def derive(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy(*_GROUP_KEY, "hour").agg(
            F.count("*").alias("query_count"),
            F.count_distinct("user_email").alias("user_count"),
            F.count_if("is_error").alias("error_count"),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("hour", "day")


class PromptPairs(HourlyStream):
    """Joins queries to prompts on the same engine within a time tolerance, in any arrival order.

    A prompt is journalled under every hour its tolerance window overlaps, so each hour can be
    computed independently. An unmatched query row is replaced when a matching prompt arrives late.
    """

    name = "prompt_pairs"

    @property
    def table(self) -> SnapshotTable:
        return self.outputs.prompt_pairs

    def transform(self, df: DataFrame) -> DataFrame:
        service = self.run.service
        queries = logs.get_user_queries(df, service).select(
            "insert_id",
            "user_email",
            "log_time",
            "engine_id",
            F.date_trunc("hour", "log_time").alias("hour_start"),
        )
        prompt_time = F.col("prompt_time")
        tolerance = service.prompt_tolerance_ms * MILLISECOND
        first_hour = F.date_trunc("hour", prompt_time - tolerance)
        last_hour = F.date_trunc("hour", prompt_time + tolerance)
        hours = F.explode(F.sequence(first_hour, last_hour, F.lit(HOUR))).alias(
            "hour_start"
        )
        prompts = (
            logs.get_prompts(df, service)
            .filter(F.col("engine_id").isNotNull())
            .select("prompt_id", prompt_time, "engine_id", hours)
        )
        return queries.unionByName(prompts, allowMissingColumns=True)

    def derive(self, facts: DataFrame) -> DataFrame:
        is_prompt = F.col("prompt_id").isNotNull()
        queries = facts.filter(~is_prompt).drop("prompt_id", "prompt_time")
        tolerance_ms = self.run.service.prompt_tolerance_ms
        return attribution.join_within_tolerance(
            queries, facts.filter(is_prompt), tolerance_ms, _GROUP_KEY
        )

    def result(self) -> DataFrame:
        query_id = F.col("insert_id").alias("query_id")
        return self.table.read().select(
            query_id, "prompt_id", "user_email", "distance_ms"
        )
