"""Test the reading history change feed against hand-calculated results."""

from datetime import date, datetime

from tariffloom.plans.readings.history import (
    reading_history_changes,
    reading_history_maintenance,
)
from tariffloom.sources.snapshot_tables import SnapshotTable
from tests.support.frames import (
    collect_row_counts,
    reading,
    create_source_df,
    write_sources,
)

USUAL_DAY = date(2021, 3, 1)
OLD_DAY = date(2020, 6, 30)


def test_lists_each_changed_reading_once_with_before_and_after_values(spark, tmp_path):
    readings = [
        reading(1),
        reading(2, read_date=OLD_DAY),
        reading(2, read_date=OLD_DAY),
        reading(3, kwh=-1, received_at=datetime(2020, 12, 31, 23, 59)),
        reading(4, kwh=-1, received_at=datetime(2021, 1, 1)),
        reading(5, nmi=None, read_date=None, received_at=datetime(2020, 9, 1)),
    ]
    data_dir = write_sources(tmp_path, meter_readings=readings)
    output_dir = f"{tmp_path}/out"
    reading_history_maintenance(spark, data_dir, output_dir=output_dir)
    history = SnapshotTable(spark, f"{output_dir}/reading_history")
    maintenance_version = history.append(
        create_source_df(spark, "meter_readings", [reading(6)])
    ).before.version

    def collect_changes(**versions):
        changes_df = reading_history_changes(
            spark, data_dir, history_dir=output_dir, **versions
        )
        return collect_row_counts(changes_df.drop("suffix", "period_no"))

    assert collect_changes(until=maintenance_version) == {
        (2, "deleted", 2, "SITE", OLD_DAY, None, 1, None): 1,
        (3, "updated", 1, "SITE", USUAL_DAY, USUAL_DAY, -1, None): 1,
        (5, "updated", 1, None, None, date(2020, 8, 31), 1, 1): 1,
    }
    assert collect_changes(since=maintenance_version) == {
        (6, "inserted", 1, "SITE", None, USUAL_DAY, None, 1): 1
    }

    history.restore(1)
    assert not collect_changes()
