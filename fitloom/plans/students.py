"""Common DataFrame operations on `study_records`, with row order defined by `record_id`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions import scalars
from fitloom.functions.parsing import parse_date
from fitloom.operators.frames import missing, sets
from fitloom.operators.frames.columns import cast_columns, clean_column_names
from fitloom.operators.frames.grouping import aggregate_groupings, pivot_table
from fitloom.operators.frames.joins import (
    drop_matching,
    keep_matching,
    merge,
    join_by_position,
)
from fitloom.operators.frames.ordering import (
    cumulative_sums,
    with_difference,
    with_rolling_mean,
)
from fitloom.operators.frames.rows import drop_duplicates, with_duplicate_flags
from fitloom.operators.stats.charts import bar_shares
from fitloom.plans.catalog import job
from fitloom.runtime import materialize
from fitloom.sources.outputs import Outputs
from fitloom.sources.tables import read_table

# Minimum score for each letter grade; anything lower is an F.
LETTER_GRADES = {99: "A", 75: "B", 60: "C", 35: "D"}


def _read_study_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_records")


def _read_term_rosters(
    spark: SparkSession, data_dir: str, *columns: str
) -> list[DataFrame]:
    records = _read_study_records(spark, data_dir)
    return [
        records.filter(F.col("term") == term).select(*columns)
        for term in ("spring", "autumn")
    ]


@job
def student_record_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicates of earlier records, as well as each student's first and last record."""
    flags = {
        "is_repeat": (None, "first"),
        "has_earlier": (["student_id"], "first"),
        "has_later": (["student_id"], "last"),
    }
    flagged = with_duplicate_flags(
        _read_study_records(spark, data_dir), "record_id", flags
    )
    is_first = ~F.col("has_earlier")
    is_last = ~F.col("has_later")
    return flagged.select(
        "record_id",
        "student_id",
        "is_repeat",
        is_first.alias("is_first"),
        is_last.alias("is_last"),
    )


@job
def missing_value_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare zero, mean, forward-fill and backward-fill imputation of missing ages and study hours."""
    records = _read_study_records(spark, data_dir)
    columns = ("age", "hours_studied")
    methods = ("zero_filled", "mean_filled", "forward_filled", "backward_filled")
    zero_cols, mean_cols, ffill_cols, bfill_cols = (
        {f"{name}_{method}": name for name in columns} for method in methods
    )

    values = records.select(
        "record_id", *columns, missing.is_complete(records).alias("is_complete")
    )
    filled = missing.fill_from_neighbours(
        missing.fill_mean(values, mean_cols),
        ["record_id"],
        ffill_cols,
        bfill_cols,
        limit=1,
    )
    imputations = [
        F.struct(
            F.lit(name).alias("column_name"),
            missing.value_or_null(values, name).isNull().alias("is_missing"),
            *[
                F.col(f"{name}_{method}").cast("double").alias(method)
                for method in methods
            ],
        )
        for name in columns
    ]
    return missing.fill_constant(filled, zero_cols, 0).select(
        "record_id", F.inline(F.array(*imputations)), "is_complete"
    )


@job
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column to identify what needs cleaning before model fitting."""
    return missing.missing_counts(_read_study_records(spark, data_dir))


@job
def roster_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the spring and autumn rosters on `student_id`, and derive the inner, left and right joins too."""
    spring, autumn = _read_term_rosters(
        spark, data_dir, "record_id", "student_id", "first_name", "last_name"
    )
    has_left = F.col("record_id_left").isNotNull()
    has_right = F.col("record_id_right").isNotNull()
    join_filters = {
        "inner": has_left & has_right,
        "left": has_left,
        "right": has_right,
        "outer": F.lit(True),
    }
    return merge(spring, autumn, ["student_id"], "outer", ("_left", "_right")).select(
        F.explode(
            F.array_compact(
                F.array(*[F.when(cond, how) for how, cond in join_filters.items()])
            )
        ).alias("join_kind"),
        "record_id_left",
        "record_id_right",
        "student_id",
        *[
            f"{name}_{side}"
            for side in ("left", "right")
            for name in ("first_name", "last_name")
        ],
    )


@job
def roster_semi_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Semi join and anti join each term's roster against the other term's on `student_id`."""
    rosters = _read_term_rosters(
        spark,
        data_dir,
        "record_id",
        "term",
        "student_id",
        "first_name",
        "last_name",
        "test_grade",
    )
    join_results = [
        join(left, right, ["student_id"]).select(
            "record_id", F.lit(how).alias("join_kind"), *left.columns[1:]
        )
        for left, right in (rosters, rosters[::-1])
        for how, join in {"semi": keep_matching, "anti": drop_matching}.items()
    ]
    return sets.union_by_name(*join_results)


@job
def roster_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the spring and autumn grades by row position."""
    spring, autumn = _read_term_rosters(spark, data_dir, "record_id", "test_grade")
    spring = spring.toDF("spring_record_id", "spring_grade")
    autumn = autumn.toDF("autumn_record_id", "autumn_grade")
    aligned = join_by_position(
        spring, autumn, ["spring_record_id"], ["autumn_record_id"]
    )
    return aligned.withColumn(
        "in_both",
        F.col("spring_record_id").isNotNull() & F.col("autumn_record_id").isNotNull(),
    )


@job
def roster_set_operations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the union, intersection, differences and UNION ALL ('stacked') of the two terms' student IDs."""
    spring, autumn = _read_term_rosters(spark, data_dir, "student_id")
    membership = materialize(sets.membership_counts(spring.dropna(), autumn.dropna()))
    Outputs(spark, output_dir).reports(set_relations=sets.set_relations(membership))

    exploded = membership.withColumn(
        "operation", F.explode(F.array_append(sets.matching_operations(), "stacked"))
    )
    copies = F.when(
        F.col("operation") == "stacked", F.col("left_copies") + F.col("right_copies")
    ).otherwise(1)
    return exploded.select("operation", "student_id", copies.alias("copies"))


@job
def student_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ages and study hours by first name, and by first name and state."""
    hours = scalars.finite_or_null("hours_studied")
    return aggregate_groupings(
        _read_study_records(spark, data_dir).dropna(subset=["first_name"]),
        {"name": ["first_name"], "name_state": ["first_name", "home_state"]},
        {
            "row_count": F.count("*"),
            "age_sum": F.zeroifnull(F.sum("age")),
            "age_max": F.max("age"),
            "hours_count": F.count(hours),
            "hours_sum": F.zeroifnull(F.sum(hours)),
            "hours_min": F.min(hours),
            "hours_max": F.max(hours),
            "hours_mean": F.avg(hours),
        },
    )


@job
def student_age_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age by state and first name, pivoted on track."""
    pivot = pivot_table(
        _read_study_records(spark, data_dir),
        ["home_state", "first_name"],
        "track",
        "age",
        ["A", "B", "C"],
    )
    return pivot.toDF("home_state", "first_name", "age_a", "age_b", "age_c")


@job
def student_filter_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the records and derive the full name, letter grade and parsed test date.

    Keeps students in tracks A and B who studied more than 7.5 hours or are older than 25.
    """
    is_match = F.col("track").isin("A", "B") & (
        (scalars.finite_or_null("hours_studied") > 7.5) | (F.col("age") > 25)
    )
    test_date = parse_date("tested_on")
    filtered = _read_study_records(spark, data_dir).filter(is_match)
    return filtered.select(
        "record_id",
        F.col("home_state").alias("state_name"),
        F.concat("first_name", F.lit("_"), "last_name").alias("full_name"),
        (F.col("age").cast("bigint") + 5).alias("age_plus_5"),
        scalars.bucketize("test_grade", LETTER_GRADES, below="F").alias("letter_grade"),
        test_date.alias("test_date"),
        test_date.between(date(2024, 1, 1), date(2024, 6, 30)).alias("in_first_half"),
    )


@job
def study_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of hours and grades over the whole table, and of grades within each state."""
    records = _read_study_records(spark, data_dir).select(
        "record_id", "home_state", "hours_studied", "test_grade"
    )
    overall = cumulative_sums(
        records,
        {
            "hours_total": scalars.finite_or_null("hours_studied"),
            "grade_total": "test_grade",
        },
        ["record_id"],
    )
    by_state = cumulative_sums(
        overall, {"state_grade_total": "test_grade"}, ["record_id"], by=["home_state"]
    )
    return by_state.select(
        "record_id", "hours_total", "grade_total", "state_grade_total"
    )


@job
def state_grade_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first difference and 20-row rolling mean of each state's grades, ordered by test date.

    Records that differ only in `record_id` are deduplicated, keeping the first. Records without a state, a grade or
    a valid date are dropped.
    """
    records = drop_duplicates(
        clean_column_names(_read_study_records(spark, data_dir)), "record_id"
    )
    parsed = records.select(
        "record_id",
        "home_state",
        parse_date("tested_on").alias("test_date"),
        "test_grade",
    )
    valid_records = missing.drop_incomplete(
        cast_columns(parsed, {"test_grade": "bigint"})
    )
    window_kwargs = {"order": ["test_date", "record_id"], "by": ["home_state"]}
    grade_changes = with_difference(
        valid_records, "test_grade", "grade_change", **window_kwargs
    )
    return with_rolling_mean(
        grade_changes, "test_grade", "recent_mean", 20, **window_kwargs
    )


@job
def state_share_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per state and term, with percentages and offsets for bar and pie charts."""
    renames = {
        "value_count": "record_count",
        "pct_of_label": "pct_of_state",
        "label_rank": "state_rank",
    }
    return bar_shares(
        _read_study_records(spark, data_dir), "home_state", "term"
    ).withColumnsRenamed(renames)


@job
def record_scalar_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate arithmetic, bitwise, logical and math expressions on centred grade and age, with Python semantics."""
    a = F.col("test_grade").cast("bigint") - 50
    b = F.col("age").cast("bigint") - 20
    return _read_study_records(spark, data_dir).select(
        "record_id",
        scalars.safe_divide(a, b).alias("ratio"),
        scalars.floor_divide(a, b).alias("floor_quotient"),
        scalars.floor_modulo(a, b).alias("remainder"),
        a.bitwiseAND(b).alias("bit_and"),
        a.bitwiseOR(b).alias("bit_or"),
        a.bitwiseXOR(b).alias("bit_xor"),
        F.bitwise_not(a).alias("bit_not"),
        F.shiftleft(a, 4).alias("shifted_left"),
        F.shiftright(a, 4).alias("shifted_right"),
        ((a > 0) & (b > 0)).alias("both_positive"),
        a.eqNullSafe(b).alias("same"),
        scalars.sigmoid(b).alias("sigmoid"),
        scalars.log_odds(F.col("test_grade") / 100).alias("log_odds"),
        scalars.safe_sqrt(a).alias("root"),
    )
