"""Test helpers for building small inputs and comparing results."""

from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewatch.sources.location import Location
from lapsewatch.sources.sinks import REPLACING_SUFFIX

BASE_DATE = date(2017, 1, 1)
POSTING_SCHEMA = "msg_id bigint, shipper_id bigint, post_day date, dt date"


def day(number):
    """Return the date ``number`` days after ``BASE_DATE``, so gaps are easy to read in tests."""
    return None if number is None else BASE_DATE + timedelta(number)


def make_arrow_table(schema, records):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )


def frame(spark, schema, records):
    return spark.createDataFrame(make_arrow_table(schema, records), schema)


def write_parquet(path, schema, records):
    pq.write_table(make_arrow_table(schema, records), path)


def make_calendars_df(spark, days_by_shipper):
    records = [
        (shipper_id, [day(n) for n in sorted(days)])
        for shipper_id, days in days_by_shipper.items()
    ]
    return frame(spark, "shipper_id bigint, days array<date>", records)


def postings(*entries):
    """Build message records from ``(shipper, posting day)`` or ``(shipper, posting day, delivery day)`` tuples."""
    return [
        (msg_id, entry[0], day(entry[1]), day(entry[-1]))
        for msg_id, entry in enumerate(entries)
    ]


def make_profiles_df(spark, *profiles):
    """Build a profiles DataFrame from ``(user ID, space-separated items, last day)`` tuples."""
    records = [
        (user_id, items.replace(" ", "\t"), day(last_day))
        for user_id, items, last_day in profiles
    ]
    return frame(spark, "user_id string, items string, last_day date", records)


def make_cargo_line(user_id, day_text, separator="#"):
    return separator.join(["m", "a", "b", user_id, *["x"] * 9, day_text])


def make_user_line(user_id, user_type="2", separator="#"):
    return separator.join([user_id, "name", "", "", user_type, "rest"])


def write_lines(folder, lines, filename="part-0.txt"):
    Path(folder).mkdir(parents=True, exist_ok=True)
    Path(folder, filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(folder)


def read_sorted_lines(folder):
    files = Path(folder).glob("[!._]*")
    return sorted(
        line for file in files for line in file.read_text("utf-8").splitlines()
    )


def snapshot_folder(folder):
    """Return a mapping of path to contents for every file under a folder."""
    return {
        file: file.read_bytes() for file in Path(folder).rglob("*") if file.is_file()
    }


def rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, with nulls last."""
    return in_order(map(tuple, (df.select(*columns) if columns else df).collect()))


def in_order(records):
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )


def assert_close(actual, expected):
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(in_order(actual), in_order(expected)):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values)


def run_sql(folder, statement):
    """Run DuckDB SQL over the Parquet tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return pa.table(connection.sql(statement))


def arrow_to_records(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


class Crash(Exception):
    """Raised to simulate a process crash."""


def inject_failure_once(monkeypatch, target, method_name, on_call=1, after=False):
    """Patch a method to raise ``Crash`` on call number ``on_call``, before or after the original runs."""
    original, calls = getattr(target, method_name), []

    def fail_once(*args, **kwargs):
        calls.append(method_name)
        if len(calls) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Crash(method_name)

    monkeypatch.setattr(target, method_name, fail_once)


@contextmanager
def killed_before_moving_to(prefix):
    """Simulate a crash at the first rename whose target name starts with ``prefix``.

    Targets ending in ``REPLACING_SUFFIX`` do not trigger the crash. All later renames
    also fail, so cleanup code cannot roll back.
    """
    original_move_to = Location.move_to
    failed_targets = []

    def move_or_fail(source, target):
        if failed_targets or (
            target.name.startswith(prefix)
            and not target.name.endswith(REPLACING_SUFFIX)
        ):
            failed_targets.append(target)
            raise Crash(prefix)
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Crash):
        patch.setattr(Location, "move_to", move_or_fail)
        yield
