import datetime
import os

from kiroku.plans import histories


def test_each_table_has_its_own_year_and_label(spark):
    day = datetime.date
    rows = [
        (1, "21", day(2022, 11, 30)), (2, "21", day(2022, 12, 1)), (3, "34", day(2021, 12, 1)), (4, "34", day(2025, 12, 1)),
        (5, "99", day(2023, 1, 1)), (6, None, day(2023, 1, 1)), (7, "22", None), (7, "21", day(2022, 11, 30)),
    ]
    df = spark.createDataFrame(rows, "seq_no int, branch_code string, day date").selectExpr("*", "'old' partition_flag")
    december = histories.History("lines", "day", 12, "LINES", dated=False)
    january = histories.History("lines", "day", 1, "X0")

    def routes(history):
        return sorted((r.seq_no, r.route, r.partition_flag) for r in histories.history_rows(df, history, (2022, 2025)).collect())

    assert routes(december) == [
        (1, "cho_2022_lines", "LINES"), (2, "cho_2023_lines", "LINES"), (3, "fun_2022_lines", "LINES"), (7, "cho_2022_lines", "LINES"),
    ]
    assert routes(january) == [
        (1, "cho_2022_lines", "X02211"), (2, "cho_2022_lines", "X02212"), (4, "fun_2025_lines", "X02512"), (7, "cho_2022_lines", "X02211"),
    ]


def test_exported_rows_are_written_below_their_route(spark, scratch):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = histories.export_table_histories(spark, root, scratch + "/out").collect()
    assert {r.table_name for r in got} == {h.table for h in histories.HISTORIES}
    for history in histories.HISTORIES:
        written = spark.read.text(f"{scratch}/out/{history.table}").collect()
        routed = [r for r in got if r.table_name == history.table]
        assert sorted((w.route, w.value.split("|")[0]) for w in written) == sorted((r.route, r.file_path) for r in routed)
        assert all(r.partition_flag in w for r, w in zip(routed[:1], [" ".join(w.value for w in written)]))
