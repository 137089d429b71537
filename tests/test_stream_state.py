"""Tests that streaming state writes scale with the machines in a micro-batch, not fleet size."""

from millwright.sources.store import Store
from millwright.streaming.state import MachineState


def test_state_appends_updated_machines_and_compacts_when_table_doubles(
    spark, tmp_path
):
    def make_df(*pairs):
        return spark.createDataFrame(pairs, "machine STRING, value INT").coalesce(1)

    store = Store(spark, str(tmp_path))
    row_counts = []
    state_values = []
    initial_df = make_df(("a", 0), ("a", 1), ("b", 2), ("c", 3))
    for update_df in (
        initial_df,
        make_df(("a", 4)),
        make_df(("a", 5), ("a", 6)),
        make_df(("b", 7), ("d", 8)),
    ):
        with store.update() as draft:
            state = MachineState(draft, "state", "machine")
            state.put(update_df)
            current_df = state.of_machines_in(
                make_df(("a", 0), ("a", 0), ("b", 0), ("unknown", 0))
            )
            state_values.append(sorted(value for _, value in current_df.collect()))
        row_counts.append(store.read("state").count())
    assert state_values == [[0, 1, 2], [2, 4], [2, 5, 6], [5, 6, 7]]
    assert row_counts == [4, 5, 7, 5]
