"""Identity resolution: cluster the email addresses that belong to the same user.

After a rename, calls carry the new address as email and the old one as subject. Resolving these
links transitively is a connected-components problem, solved with the alternating large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
Each step is an aggregation and a join, so no cluster or adjacency list is ever collected.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatkeeper import session
from seatkeeper.functions.evaluation import prevent_pushdown
from seatkeeper.functions.identity import is_human_user, subject_name
from seatkeeper.functions.text import strip
from seatkeeper.operators.components import connected_components
from seatkeeper.operators.joins import lookup_join
from seatkeeper.operators.licenses import SEAT_KEY, aggregate_seats
from seatkeeper.operators.logs import (
    PRINCIPAL_SUBJECT,
    filter_by_time_range,
    get_service_calls,
    get_user_queries,
)
from seatkeeper.operators.revocation import is_dormant
from seatkeeper.operators.seat_usage import get_last_query_times
from seatkeeper.settings import Service


def identity_clusters(logs: DataFrame, service: Service) -> DataFrame:
    """Return each human user name in the service calls with its cluster's minimum name and size."""
    edges = session.checkpoint(_extract_name_pairs(logs, service))
    clusters = cluster_names(edges)
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    names = edges.select(
        F.explode(F.array("high", "low")).alias("user_email")
    ).distinct()
    return names.join(
        lookup_join(clusters, sizes, ["cluster_id"]), "user_email", "left"
    ).select(
        "user_email",
        F.coalesce("cluster_id", "user_email").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def alias_protected_seats(
    licenses: DataFrame,
    logs: DataFrame,
    service: Service,
    cutoff: datetime,
    as_of: datetime,
) -> DataFrame:
    """Find dormant seats whose holder has recent queries only under an alias."""
    last_queries = get_last_query_times(
        get_user_queries(filter_by_time_range(logs, cutoff, as_of), service)
    )
    subject_logs = logs.filter(subject_name(F.col(PRINCIPAL_SUBJECT)).isNotNull())
    members = cluster_names(_extract_name_pairs(subject_logs, service)).join(
        last_queries, "user_email", "left"
    )
    is_active = F.col("last_query_time").isNotNull()
    sort_key = F.struct(-F.unix_micros("last_query_time"), "user_email")
    active_aliases = (
        members.filter(is_active)
        .groupBy("cluster_id")
        .agg(
            F.min_by("user_email", sort_key).alias("active_alias"),
            F.max("last_query_time").alias("alias_query_time"),
        )
    )
    aliased_users = lookup_join(
        members.filter(~is_active), active_aliases, ["cluster_id"], "inner"
    )
    return (
        aggregate_seats(licenses, service)
        .filter(is_dormant(cutoff))
        .join(aliased_users, "user_email")
        .select(*SEAT_KEY, "active_alias", "alias_query_time")
    )


def cluster_names(edges: DataFrame) -> DataFrame:
    """Map each linked name (``user_email``) to the minimum name in its component (``cluster_id``).

    Each edge consists of the names ``high`` and ``low``, with ``low <= high``.
    """
    return connected_components(edges).toDF("user_email", "cluster_id")


def _extract_name_pairs(logs: DataFrame, service: Service) -> DataFrame:
    """Extract distinct pairs of names logged together. A call with one name yields a self-loop."""
    raw_names = F.array("principal_email", subject_name(F.col("principal_subject")))
    normalised_names = F.transform("logged", lambda name: strip(F.lower(name)))
    human_names = F.filter(normalised_names, lambda name: is_human_user(name, service))
    return (
        get_service_calls(logs, service)
        .select(raw_names.alias("logged"))
        .distinct()
        .select(prevent_pushdown(human_names).alias("names"))
        .filter(F.size("names") > 0)
        .select(F.array_max("names").alias("high"), F.array_min("names").alias("low"))
        .distinct()
    )
