"""Fixtures that measure how many rows a job materializes and shuffles."""

import pytest

from citeloom.plans import scratch


@pytest.fixture
def stored_rows(caplog):
    """Return a function that lists the row count of each scratch table written so far."""
    caplog.set_level("DEBUG", scratch.__name__)
    return lambda: [
        record.args[1]["rows"]
        for record in caplog.records
        if record.module == "scratch"
    ]


@pytest.fixture
def shuffled_rows():
    """Return a function that executes a DataFrame and counts the shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        n_rows = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        if node_type == "ShuffleExchangeExec":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
        return n_rows

    def count_shuffled_rows(df):
        df.collect()
        return sum_shuffle_records(df._jdf.queryExecution().executedPlan())

    return count_shuffled_rows


@pytest.fixture
def shuffled_per_table(monkeypatch, shuffled_rows):
    """Return a function that starts recording shuffled row counts for scratch tables with the given columns."""
    counts = []
    original_write = scratch.write_measured

    def track_shuffles(*columns):
        def count_and_write(df, path, **aggregates):
            if set(columns) <= set(df.columns):
                counts.append(shuffled_rows(df))
            return original_write(df, path, **aggregates)

        monkeypatch.setattr(scratch, "write_measured", count_and_write)
        return counts

    return track_shuffles
