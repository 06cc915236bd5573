"""Incremental linear regression over a stream's full history."""

from pyspark.sql import DataFrame, SparkSession

from clanlens.functions.casts import finite_or_null
from clanlens.models.linear import INTERCEPT, Linear
from clanlens.operators.cleaning import encode_flags
from clanlens.operators.moments import Moments, collect_moments
from clanlens.schema import MEMBER_TROPHIES, PREDICTORS, TROPHY_MODEL_SPEC
from clanlens.sources.tables import create_local_dataframe
from clanlens.streaming.deduplication import deduplicate_by_id
from clanlens.streaming.runner import TriggerConfig, StreamJob


def stream_linear_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Fit the least-squares trophy model on all complete, deduplicated updates received so far.

    Each micro-batch merges its moments with the stored moments and solves again. This gives the
    exact fit without rereading earlier rows.
    """
    job = StreamJob(spark, "stream_linear_refit", out_dir, pace)
    columns = TROPHY_MODEL_SPEC.columns

    def refit(batch_df: DataFrame) -> dict[str, DataFrame]:
        moments = collect_moments(batch_df, columns)
        if job.store.exists():
            moments += Moments.from_list(
                columns, job.store.read("moments").first().figures
            )
        if moments.n:
            terms = (
                Linear().solve(moments.scatter(), PREDICTORS, MEMBER_TROPHIES).terms()
            )
        else:
            terms = [(term, None) for term in (INTERCEPT, *PREDICTORS)]
        rows = [(*term, moments.n) for term in terms]
        return {
            "moments": create_local_dataframe(
                spark, [[moments.to_list()]], "figures array<double>"
            ),
            "coefficients": create_local_dataframe(
                spark, rows, "term string, coefficient double, n bigint"
            ),
        }

    complete_updates = (
        encode_flags(job.read(data_dir, "clan_updates"), TROPHY_MODEL_SPEC.flags)
        .select(
            "update_id",
            *PREDICTORS,
            finite_or_null(MEMBER_TROPHIES).alias(MEMBER_TROPHIES)
        )
        .dropna()
    )
    job.replace_tables(
        deduplicate_by_id(complete_updates, "update_id"), refit, mode="append"
    )
    return job.store.read("coefficients")
