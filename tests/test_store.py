import pytest

from tallyhour import Store
from tests.support.compare import to_row_tuples
from tests.support.tables import as_date

SCHEMA = "day date, n long"
FIRST = as_date("2026-01-01")
SECOND = as_date("2026-01-02")
THIRD = as_date("2026-01-03")


def test_writes_are_visible_to_new_readers_only_after_publish(spark, frame, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace("a", frame(SCHEMA, [(FIRST, 1)]))
    writer.publish(step=1, name="kept")
    writer.replace("a", writer.read("a").selectExpr("day", "n + 1 AS n"))
    writer.replace("b", frame(SCHEMA, []))

    reader = Store(spark, tmp_path)
    assert to_row_tuples(writer.read("a")) == [(FIRST, 2)]
    assert to_row_tuples(reader.read("a")) == [(FIRST, 1)] and "b" not in reader

    writer.publish(step=2)
    new_reader = Store(spark, tmp_path)
    assert to_row_tuples(reader.read("a")) == [(FIRST, 1)]
    assert (
        to_row_tuples(new_reader.read("a")) == [(FIRST, 2)]
        and to_row_tuples(new_reader.read("b")) == []
    )
    assert new_reader.progress == {"step": 2, "name": "kept"}
    assert len(new_reader.unused_folders()) == 1


def test_partition_overwrite_truncate_and_append(spark, frame, tmp_path):
    store = Store(spark, tmp_path)
    store.replace("t", frame(SCHEMA, [(FIRST, 1), (SECOND, 2), (THIRD, 3)]), "day")
    store.replace_partitions("t", frame(SCHEMA, [(SECOND, 20)]), "day", [SECOND, THIRD])
    store.append("t", frame(SCHEMA, [(FIRST, 10)]), "day")
    assert sorted(to_row_tuples(store.read("t"))) == [
        (FIRST, 1),
        (FIRST, 10),
        (SECOND, 20),
    ]
    assert to_row_tuples(store.read("t", [SECOND])) == [(SECOND, 20)]
    assert (
        store.read("t", [THIRD]).isEmpty()
        and store.read("t", [THIRD]).dtypes == store.read("t").dtypes
    )


def test_conflicting_publish_is_rejected(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish(by="first")
    with pytest.raises(FileExistsError):
        second_writer.publish(by="second")
    assert Store(spark, tmp_path).progress == {"by": "first"}
