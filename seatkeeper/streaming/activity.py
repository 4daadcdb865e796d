"""Streams that track user activity: latest calls, inactivity gaps and unlicensed use."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.operators import activity, licenses, logs
from seatkeeper.sources.keyed import KeyedTable
from seatkeeper.streaming.base import Stream


class LastActivity(Stream):
    """Maintains the latest call per principal. Late-arriving entries never overwrite newer ones."""

    name = "last_activity"

    @property
    def table(self) -> KeyedTable:
        """The table of each principal's latest call."""
        return self.outputs.keyed("last_calls", ["user_email"], activity.latest_calls)

    def transform(self, df: DataFrame) -> DataFrame:
        return activity.get_principal_calls(df, self.run.service).filter(
            F.col("user_email") != ""
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(label, batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class InactivityAlerts(Stream):
    """Maintains an alert for each inactivity gap over the threshold, open until activity resumes.

    The state holds each user's first and last query per threshold-length window, which is only a
    few rows a year. Each evaluation recomputes and replaces all of a user's alerts from this state,
    so alerts invalidated by late-arriving entries are corrected or removed.
    """

    name = "inactivity_alerts"
    pinned = ("inactivity_days",)

    @property
    def table(self) -> KeyedTable:
        """The table of each user's latest assessment and its alerts."""
        return self.outputs.keyed(
            "inactivity_alerts", ["user_email"], _latest_assessments
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return activity.to_zero_length_spans(
            logs.get_user_queries(df, self.run.service)
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        as_of = self.clock()
        spans_df = activity.condense_spans(batch_df, self.run.settings.threshold, as_of)
        with session.cached(spans_df):
            self._spans(as_of).upsert(label, spans_df)
            self._assess(label, as_of, spans_df.select("user_email"))

    def clock(self) -> datetime:
        """Return the stream's current time, clamped to no earlier than the last assessment."""
        now = super().clock()
        return max(now, self._assessed_at() or now)

    def follow_clock(self) -> None:
        if (as_of := self.clock()) != self._assessed_at():
            self._assess(f"clock-{as_of:%Y%m%dT%H%M%S.%f}", as_of)

    def result(self) -> DataFrame:
        return self.table.read().select("user_email", F.inline("alerts"))

    def _spans(self, as_of: datetime) -> KeyedTable:
        merge_fn = partial(
            activity.condense_spans, period=self.run.settings.threshold, as_of=as_of
        )
        num_buckets = self.run.settings.table_buckets
        return KeyedTable(self.folder / "spans", ["user_email"], merge_fn, num_buckets)

    def _assessed_at(self) -> datetime | None:
        latest_snapshot = self.table.snapshots.latest()
        return (
            datetime.fromisoformat(latest_snapshot.notes["as_of"])
            if latest_snapshot
            else None
        )

    def _assess(
        self, label: str, as_of: datetime, active_users_df: DataFrame | None = None
    ) -> None:
        """Recompute alerts for users who have new queries or are affected by elapsed time.

        The first assessment covers all users.
        """
        spans_table = self._spans(as_of)
        threshold = self.run.settings.threshold
        users_df, version = None, 1
        if latest_snapshot := self.table.snapshots.latest():
            previous_as_of = self._assessed_at()
            version = latest_snapshot.number + 1
            users_df = activity.find_users_to_reevaluate(
                spans_table.snapshots.read(), threshold, previous_as_of, as_of
            )
            if active_users_df is not None:
                users_df = (
                    active_users_df
                    if previous_as_of == as_of
                    else users_df.union(active_users_df)
                )
        alert = F.when(
            F.col("is_long"), F.struct("last_query_time", "due_time", "return_time")
        )
        assessments = (
            activity.find_inactivity_gaps(
                spans_table.read(keys=users_df), threshold, as_of
            )
            .groupBy("user_email")
            .agg(
                F.lit(version).alias("assessment"),
                F.collect_list(alert).alias("alerts"),
            )
        )
        self.table.upsert(label, assessments, {"as_of": as_of.isoformat()})


class UnlicensedUse(Stream):
    """Maintains one alert per user per day for queries made without an assigned licence."""

    name = "unlicensed_use"
    lookups = ("user_licenses",)

    def transform(self, df: DataFrame) -> DataFrame:
        return logs.get_user_queries(df, self.run.service).select(
            "user_email", "log_time"
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        daily_activity_df = (
            batch_df.groupBy("user_email", F.to_date("log_time").alias("activity_day"))
            .agg(F.min("log_time").alias("first_query_time"))
            .withColumn("week", F.trunc("activity_day", "week"))
        )
        alerts_df = licenses.filter_unlicensed(daily_activity_df, self.run.licenses())
        self.outputs.unlicensed_use.merge(label, alerts_df, _earliest_alerts)

    def result(self) -> DataFrame:
        return self.outputs.unlicensed_use.read().drop("week")


def _latest_assessments(assessments: DataFrame) -> DataFrame:
    return assessments.groupBy("user_email").agg(
        F.max("assessment").alias("assessment"),
        F.max_by("alerts", "assessment").alias("alerts"),
    )


def _earliest_alerts(stored: DataFrame, new: DataFrame) -> DataFrame:
    group_keys = ["user_email", "activity_day", "week"]
    earliest_alert = F.min(F.struct("first_query_time", "state")).alias("earliest")
    return (
        stored.unionByName(new)
        .groupBy(*group_keys)
        .agg(earliest_alert)
        .select(*group_keys, "earliest.*")
    )
