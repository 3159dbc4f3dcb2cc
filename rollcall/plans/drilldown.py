"""Intermediate results of the monthly report, for tracing a published metric back to its source rows.

Each view applies one business rule to the full tables, reusing the report's own logic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import (
    NAME_DATE_PATTERN,
    format_timestamp,
    dated_name_column,
    day_of,
    previous_month_bounds,
)
from rollcall.functions.labels import (
    CENTER_COUNTRY,
    is_home,
    kind_label,
    platform_label,
)
from rollcall.functions.money import net_of_vat
from rollcall.functions.rules import (
    ended_recently,
    is_sold,
    is_unapproved,
    was_approved,
)
from rollcall.operators.columns import select_and_rename, rename
from rollcall.operators.counting import count_by, pivot_counts, filter_not_null
from rollcall.operators.joins import filter_by_keys
from rollcall.operators.ordered import with_row_number
from rollcall.operators.picks import last_per_key
from rollcall.plans import activity, extracts
from rollcall.plans.affiliation import (
    ROLES,
    assign_primary_center,
    center_links,
    reported_users,
)
from rollcall.plans.centers import center_profiles
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.tables import Source, Tables


def center_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return each center's attributes, using the column names published in the extracts."""
    column_mapping = {
        "id": "center_id",
        "created": "created",
        "name": "name",
        "kind": "kind",
        "type_name": "type__name",
        "portal_code": "portal_center__code",
        "status": "status",
    }
    return select_and_rename(Tables(spark, source).centers, column_mapping)


def home_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return home-country centers, which are reported under their original kind."""
    return center_profiles(Tables(spark, source)).filter(
        is_home(F.col(CENTER_COUNTRY), settings)
    )


def abroad_centers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return centers that are abroad or have no country, keeping their original kind."""
    return center_profiles(Tables(spark, source)).filter(
        ~is_home(F.col(CENTER_COUNTRY), settings)
    )


def abroad_centers_as_reported(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return ``abroad_centers`` with ``kind`` replaced by the abroad label."""
    return abroad_centers(spark, source, settings).withColumn(
        "kind", F.lit(settings.abroad_label)
    )


def center_count_by_status(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the center report by status to show how many closed centers it includes."""
    label = kind_label(F.col(CENTER_COUNTRY), F.col("kind"), settings)
    centers = center_profiles(Tables(spark, source)).withColumn("kind", label)
    return count_by(centers, ["status", "kind"], "center_count")


def admin_centers(spark: SparkSession, source: Source) -> DataFrame:
    """Join admin links to center profiles, dropping links with no matching center."""
    tables = Tables(spark, source)
    return tables.admins.join(center_profiles(tables), "center_id")


def latest_employments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest employment application for each teacher."""
    return last_per_key(
        filter_not_null(extracts.employments(spark, source), "user_id"),
        ["user_id"],
        ["id"],
    )


def all_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return user-to-center links for all roles, including duplicates."""
    return center_links(Tables(spark, source)).drop("precedence")


def primary_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return the primary role and center that each linked user is reported under."""
    tables = Tables(spark, source)
    return assign_primary_center(
        tables, center_profiles(tables).select("center_id"), "role"
    )


def users_as_reported(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return reportable users with their center, if any, and the type and kind they are counted under."""
    return reported_users(Tables(spark, source), settings).select(
        "user_id", "type", "center_id", "kind"
    )


def users_by_own_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count users by their own country and type. The user report uses the center's country instead."""
    return count_by(Tables(spark, source).users, ["alpha2", "type"], "user_count")


def users_by_type_row(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot reportable admin, teacher and parent counts into one row, for comparison with active users."""
    counts = count_by(extracts.users(spark, source), ["type"], "user_count")
    return pivot_counts(counts, "type", "user_count", ROLES)


def run_day_log(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the activity log for the run date, the only day that the report reads."""
    return activity.filter_log_by_date(Tables(spark, source).log, settings.run_date)


def run_day_post_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top center ids by post count on the run date, before the center lookup."""
    return activity.get_top_centers(Tables(spark, source), settings)


def active_center_records(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the master records that match the active center ids."""
    return activity.active_center_details(spark, source, settings).drop(CENTER_COUNTRY)


def active_home_kinds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active home-country centers by kind, ranked by descending count."""
    tables = Tables(spark, source)
    active_centers = activity.filter_active_centers(
        home_centers(spark, tables, settings), tables, settings
    )
    return with_row_number(
        count_by(active_centers, ["kind"], "center_count"),
        [F.desc("center_count"), "kind"],
        "position",
    )


def active_abroad_total(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active centers abroad, returning one row even if the count is zero."""
    is_abroad = ~is_home(F.col(CENTER_COUNTRY), settings)
    return activity.active_center_details(spark, source, settings).agg(
        F.count_if(is_abroad).alias("center_count")
    )


def active_center_admins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the admin links of centers that are active according to the log."""
    tables = Tables(spark, source)
    active_centers = activity.active_center_labels(tables, settings)
    return filter_by_keys(
        tables.admins, active_centers, "center_id", settings.active_center_limit
    )


def recent_logins(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return users whose last login is recent enough for the active-user report."""
    return activity.recently_seen_users(Tables(spark, source), settings)


def approved_employments(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approved employments that qualify a teacher as active."""
    return Tables(spark, source).employments.filter(was_approved())


def approved_children(spark: SparkSession, source: Source) -> DataFrame:
    """Return children with an approved enrollment, which qualifies a parent as active."""
    tables = Tables(spark, source)
    approved_child_ids = (
        tables.enrollments.filter(was_approved())
        .select(F.col("child_id").alias("id"))
        .distinct()
    )
    return tables.children.join(approved_child_ids, "id", "left_semi")


def role_holders(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return distinct user ids that qualify as an admin, teacher or parent, regardless of last login."""
    tables = Tables(spark, source)
    return activity.qualifying_roles(
        tables, activity.active_center_labels(tables, settings), settings
    )


def unapproved_enrollments(spark: SparkSession, source: Source) -> DataFrame:
    """Return enrollments whose approval flag is false. Null flags are excluded."""
    return Tables(spark, source).enrollments.filter(is_unapproved())


def recently_ended_employments(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return employments that ended since the start of last month, regardless of the teacher's join date."""
    return Tables(spark, source).employments.filter(ended_recently(settings))


def device_platforms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each device's raw push type and the platform it maps to."""
    return Tables(spark, source).devices.select(
        "id", "push_type", platform_label("push_type").alias("platform")
    )


def device_ver_unlabelled(spark: SparkSession, source: Source) -> DataFrame:
    """Return the device report with the raw push type in ``os``, to distinguish its Android rows."""
    counts = count_by(Tables(spark, source).devices, ["push_type", "os"], "count")
    return rename(counts, {"push_type": "os", "os": "version"})


def sold_lines_gross(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sold order lines as exported by the shop, with VAT included."""
    return Tables(spark, source).order_lines.filter(is_sold(settings))


def settled_amounts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each order's settled amount, gross and net of VAT."""
    gross = F.col("order_settle_amount")
    amount_cols = [gross.alias("gross"), net_of_vat(gross, settings).alias("net")]
    return Tables(spark, source).orders.select("order_id", *amount_cols)


def run_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct log date as a run date, with the first and last day of its previous month."""
    cutoff, month_end = previous_month_bounds("log_date")
    log_dates = Tables(spark, source).log.select("log_date").distinct()
    return log_dates.select(
        F.col("log_date").alias("run_date"),
        cutoff.alias("cutoff"),
        month_end.alias("month_end"),
    )


def log_folder_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the expected line count for each daily directory of the raw log."""
    daily_counts = count_by(Tables(spark, source).log, ["log_date"], "lines")
    return daily_counts.select(
        dated_name_column("log", "log_date").alias("folder"), "lines"
    )


def join_times_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's ``date_joined`` in the formats used for index names, cutoffs and documents."""
    join_date = day_of("date_joined")
    return extracts.users(spark, source).select(
        "user_id",
        F.date_format(join_date, NAME_DATE_PATTERN).alias("name_date"),
        join_date.cast("string").alias("iso_date"),
        format_timestamp("date_joined").alias("clock_time"),
    )
