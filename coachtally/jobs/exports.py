"""CSV exports for staff: a roster for every coach, and all meetings with row labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.jobs.headers import MEETING_EXPORT_HEADERS
from coachtally.operators.ordering import with_row_index
from coachtally.plans.credit import baselined_customers
from coachtally.sources.csv_files import Headers
from coachtally.sources.publishing import Output, publish, read_published
from coachtally.sources.storage import output_folder
from coachtally.sources.tables import Source, read_validated_tables

_EXPORTED_MEETING_COLUMNS = {
    "id": "meeting_id",
    "date_time_c": "meeting_ts",
    "customer_c": "customer_id",
    "coach_met_with_c": "coach_id",
    "notes_c": "notes",
}


def baselined_rosters(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish every coach's baselined customers as `baselined_rosters/roster=NAME`.

    Partition values are URL-encoded because not every file system supports accented characters.
    The `coach` column keeps the original spelling. A large roster is written by several tasks.
    """
    rosters = baselined_customers(spark, source).withColumn(
        "roster", F.url_encode("coach")
    )
    path = f"{output_folder(spark, output)}/baselined_rosters"
    range_partitioned = rosters.repartitionByRange("roster", "customer_id")
    publish(Output(range_partitioned, partition_by=["roster"]), path)
    return read_published(spark, path)


def numbered_meeting_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    headers: Headers = MEETING_EXPORT_HEADERS,
) -> DataFrame:
    """Export all meetings with their notes as `numbered_meetings`, indexed from 0 in id order.

    Returns the exported rows with empty cells read as null, matching spreadsheet behaviour.
    """
    (meetings,) = read_validated_tables(
        spark, source, {"meetings": _EXPORTED_MEETING_COLUMNS}
    ).values()
    export_df = meetings.select(*_EXPORTED_MEETING_COLUMNS).toDF(
        *_EXPORTED_MEETING_COLUMNS.values()
    )
    path = f"{output_folder(spark, output)}/numbered_meetings"
    publish(Output(with_row_index(export_df, "meeting_id"), headers), path)
    return read_published(spark, path, empty_as_null=True)
