"""Streaming jobs that serve scoring requests.

A redelivered request must not be answered twice, no matter how late it arrives, so by default every request id
stays in the state store. If the redelivery delay has a known limit, ``watermark_delay`` bounds that state.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortline.execution import cached
from cohortline.models.linear import LinearModel
from cohortline.plans.scoring import (
    CURVES,
    REJECTS,
    answer_risk_requests,
    request_curves,
    split_curves_and_rejects,
)
from cohortline.sources.requests import REQUEST_ID
from cohortline.sources.stored import AppendTable, UpsertTable
from cohortline.streaming.jobs import StreamingJob, start_stream

_MICROSECONDS_PER_HOUR = 3_600_000_000


def deduplicate_requests(
    requests: DataFrame, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate requests by id. ``watermark_delay``, such as "7 days", is measured from ``received_at``."""
    if watermark_delay is None:
        return requests.dropDuplicates([REQUEST_ID])
    return requests.withWatermark(
        "received_at", watermark_delay
    ).dropDuplicatesWithinWatermark([REQUEST_ID])


def serve_risk_requests(
    requests: DataFrame,
    models: Mapping[str, LinearModel],
    output_dir: str,
    interval: str | None = None,
    watermark_delay: str | None = None,
) -> StreamingJob:
    """Append one response per necrosis or death risk request to the ``answers`` table."""
    spark = requests.sparkSession
    path = f"{output_dir}/answers"
    responses = answer_risk_requests(
        deduplicate_requests(requests, watermark_delay), models
    ).drop("sent_at")
    query = start_stream(
        responses.writeStream.format("parquet").option("path", path),
        output_dir,
        interval,
    )
    return StreamingJob(
        query, lambda: spark.read.schema(responses.schema).parquet(path)
    )


def serve_curve_requests(
    requests: DataFrame,
    model: LinearModel,
    output_dir: str,
    interval: str | None = None,
    watermark_delay: str | None = None,
) -> StreamingJob:
    """Append one curve per valid request to the ``curves`` table, and invalid requests to ``rejects``.

    ``model`` includes the cohort medians and is fixed at startup.
    """
    responses = request_curves(deduplicate_requests(requests, watermark_delay), model)
    curves, rejects = (
        AppendTable(requests.sparkSession, f"{output_dir}/{name}", df.schema)
        for name, df in zip((CURVES, REJECTS), split_curves_and_rejects(responses))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for table, df in zip((curves, rejects), split_curves_and_rejects(batch_df)):
                table.write(df, batch_id)

    return StreamingJob(
        start_stream(
            responses.writeStream.foreachBatch(write_batch), output_dir, interval
        ),
        curves.read,
    )


def monitor_hourly_risk(
    requests: DataFrame,
    models: Mapping[str, LinearModel],
    output_dir: str,
    interval: str | None = None,
) -> StreamingJob:
    """Maintain the ``hourly`` table of request volume, errors and predicted risk per UTC hour and model.

    Requests are bucketed by the hour they were sent, however late they arrive, so no window is ever finalized.
    """
    sent_micros = "unix_micros(nvl(sent_at, received_at))"
    metrics = (
        answer_risk_requests(deduplicate_requests(requests), models)
        .groupBy(
            expr(
                f"timestamp_micros({sent_micros} - pmod({sent_micros}, {_MICROSECONDS_PER_HOUR})) AS hour_start"
            ),
            "model_name",
        )
        .agg(
            expr("count(*) AS n_requests"),
            expr("count_if(status = 'invalid') AS n_invalid"),
            expr("count_if(status = 'no_model') AS n_no_model"),
            expr("avg(probability) AS mean_probability"),
            expr("max(probability) AS max_probability"),
        )
    )
    table = UpsertTable(
        requests.sparkSession,
        f"{output_dir}/hourly",
        metrics.schema,
        ["hour_start", "model_name"],
    )
    writer = metrics.writeStream.outputMode("update").foreachBatch(table.write)
    return StreamingJob(start_stream(writer, output_dir, interval), table.read)
