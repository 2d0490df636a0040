"""Track responses to outreach contacts from the message stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, when
from pyspark.sql.streaming import DataStreamReader

from lapsewatch.dates import DayWindow
from lapsewatch.functions.days import collect_calendar, first_day_after
from lapsewatch.operators.activity import active_day_rows
from lapsewatch.operators.uplift import RESPONSE_DAYS
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.location import Location
from lapsewatch.sources.tables import TABLE_SCHEMAS
from lapsewatch.streaming.clocked import ClockedJob

# Each input table has its own subdirectory in the input directory.
INPUTS = ("cargo_msgs", "outreach_log")
KEYS = ["shipper_id", "outreach_day"]
SCHEMA = (
    "shipper_id bigint, outreach_day date, status string, answered_on date, "
    "outcome string, closes_on date, due_on date"
)


class OutreachResponses(ClockedJob):
    """Maintains a table of contacts, each ``open``, ``answered``, ``superseded`` or ``expired``.

    A posting is attributed to the latest preceding contact, if that is at most 30 days old. The
    state store holds each shipper's posting and contact dates, so late data from either input
    corrects that shipper's contacts. Each contact is stored with its projected outcome, assuming no
    further data, and is closed when the clock reaches ``closes_on``.
    """

    output_mode = "update"
    batch_schema = "shipper_id bigint, days array<date>, postings array<date>"

    def __init__(self, root: Location, last_day: date = date.max) -> None:
        super().__init__(root, KeyedTable(root / "contacts", SCHEMA, KEYS), last_day)

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        dirs = {
            name: (Location(self.root.spark, input_dir) / name).make_folder()
            for name in INPUTS
        }
        messages, outreach_log = (
            reader.load(str(table_dir), self.file_format, TABLE_SCHEMAS[name])
            for name, table_dir in dirs.items()
        )
        return messages.unionByName(outreach_log, allowMissingColumns=True)

    def transform(self, source: DataFrame) -> DataFrame:
        return source.groupBy("shipper_id").agg(
            collect_calendar(when(~col("held_out"), col("outreach_day"))).alias("days"),
            collect_calendar(col("post_day")).alias("postings"),
            F.max("dt").alias("dt"),
        )

    def apply(self, batch: DataFrame, clock: date) -> None:
        updated = _resolve_contact_outcomes(batch)
        due = self.table.where(DayWindow(self.clock, clock).holds(col("due_on")))
        contacts = updated.union(
            due.join(batch, "shipper_id", "left_anti").select(updated.columns)
        )

        is_future = col("outreach_day") > clock
        is_open = col("closes_on") > clock
        status = when(is_future, None).when(is_open, "open").otherwise(col("outcome"))
        status_columns = {
            "status": status,
            "answered_on": when(status == "answered", col("closes_on")),
            "due_on": when(is_future, col("outreach_day")).when(
                is_open, col("closes_on")
            ),
        }
        self.table.upsert(contacts.withColumns(status_columns), clock=str(clock))

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .dropna(subset="status")
            .select(*KEYS, "status", "answered_on")
        )


def _resolve_contact_outcomes(shippers: DataFrame) -> DataFrame:
    """Return each contact's ``outcome`` and ``closes_on`` date, based on the data seen so far."""
    day = col("day")
    response_day = col("answer")
    deadline = least("next_day", day + RESPONSE_DAYS)
    outcome = when(response_day <= deadline, "answered")
    outcome = outcome.when(col("next_day") == deadline, "superseded")
    return (
        active_day_rows(shippers)
        .withColumn("answer", first_day_after(col("postings"), day))
        .select(
            "shipper_id",
            day.alias("outreach_day"),
            outcome.otherwise("expired").alias("outcome"),
            least(response_day, deadline).alias("closes_on"),
        )
    )
