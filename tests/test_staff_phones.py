"""Batches of staff phone changes on hand-built rows; names and numbers are made up for the test."""

from tablewarden.hospital import HOSPITAL
from tablewarden.plans.changes import staff_phone_swap_update
from tablewarden.session import scratch_dir


def test_staff_trade_phones_and_refused_batches_change_nothing(spark):
    folder = scratch_dir(spark, "phones")
    phones = {1: "a", 2: "b", 3: "c", 4: "d", 5: None, 6: "f", 7: "g"}
    staff = [(k, f"staff {k}", False, True, False, phone, 1) for k, phone in phones.items()]
    spark.createDataFrame(staff, HOSPITAL["staff"].struct(stored=True)).write.parquet(f"{folder}/staff.parquet")
    changes = [
        (1, 1, "b"), (1, 2, "A "),  # a trade
        (2, 3, "D"), (2, 6, "new"),  # staff 4 keeps d
        (3, 4, None),  # staff 5 has none either
        (4, 7, "x" * 21),
        (5, 99, "z"),
    ]
    rows = [("staff_phone_changes", *change) for change in changes]
    spark.createDataFrame(rows, "table_name string, batch_id bigint, staff_id bigint, phone_number string").write.parquet(f"{folder}/changes.parquet")
    got = {r.staff_id: r.phone_number for r in staff_phone_swap_update(spark, folder, f"{folder}/out").collect()}
    assert got == phones | {1: "b", 2: "A "}
    refused = {tuple(r) for r in spark.read.parquet(f"{folder}/out/refused").collect()}
    assert refused == {(2, "phone held by others"), (3, "phone held by others"), (4, "phone too long"), (5, "unknown staff")}
