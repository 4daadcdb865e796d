"""Pre-cycle checks that flag incorrect revocations and plan seat reallocation.

The cycle only considers the last login time. These operators cross-check it against the log.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper.operators.licenses import SEAT_KEY, get_seat_rows
from seatkeeper.operators.ordering import assign_row_numbers
from seatkeeper.operators.revocation import is_dormant
from seatkeeper.operators.seat_usage import get_last_query_times
from seatkeeper.settings import Service


def check_revocation_safeguards(
    licenses: DataFrame,
    recent_queries: DataFrame,
    active_aliases: DataFrame,
    service: Service,
    cutoff: datetime,
) -> DataFrame:
    """Return each seat a cycle would try to revoke, with its highest-priority ``objection`` or null.

    ``queried``: the holder has made a query since the cutoff. ``renamed``: they did so under another
    email, per ``active_aliases``. ``newly_assigned``: the seat was assigned on or after the cutoff.
    """
    objection = (
        F.when(F.col("last_query_time").isNotNull(), "queried")
        .when(F.col("active_alias").isNotNull(), "renamed")
        .when(F.col("assigned_at") >= cutoff, "newly_assigned")
    )
    evidence_time = F.coalesce("last_query_time", "alias_query_time", "assigned_at")
    return (
        get_seat_rows(licenses, service)
        .groupBy(*SEAT_KEY)
        .agg(
            F.max("last_login_time").alias("last_login_time"),
            F.max("create_time").alias("assigned_at"),
        )
        .filter(is_dormant(cutoff))
        .join(active_aliases, list(SEAT_KEY), "left")
        .join(get_last_query_times(recent_queries), "user_email", "left")
        .select(
            *SEAT_KEY,
            "last_login_time",
            objection.alias("objection"),
            F.when(objection.isNotNull(), evidence_time).alias("evidence_time"),
        )
    )


def plan_reallocation(outcomes: DataFrame, unlicensed_users: DataFrame) -> DataFrame:
    """Rank unlicensed users by query count and allocate each one a revoked seat, if any remain.

    The longest-idle seat goes to the most active user. Both sides are sorted and joined on row number.
    """
    ranked_seats, _ = assign_row_numbers(
        outcomes.filter("revoked").select("last_activity", *SEAT_KEY),
        ["last_activity", *SEAT_KEY],
        "priority",
    )
    ranked_users, _ = assign_row_numbers(
        unlicensed_users, [F.desc("query_count"), "user_email"], "priority"
    )
    available_seats = ranked_seats.withColumnRenamed("user_email", "previous_holder")
    return ranked_users.join(available_seats, "priority", "left").select(
        "priority", "user_email", "query_count", "parent_resource", "previous_holder"
    )
