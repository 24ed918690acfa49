"""Registry and staging changes take effect together, once, and survive a job that stops halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cairn.plans import runs
from cairn.sources.state import State, state_of

NOW = dt.datetime(2025, 1, 1)


@pytest.fixture
def state(spark, tables_dir, tmp_path):
    return runs.registry_state(spark, tables_dir, str(tmp_path / "registry"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_retention_prunes_once(spark, tables_dir, state):
    staged = state.read("staged_trials")
    kept = runs.staged_top_k(spark, tables_dir, state=state)
    left = state.read("staged_trials")
    assert rows(left.where("val_mae is not null").select("id")) == rows(kept.select("id"))
    assert left.where("val_mae is null").count() == staged.where("val_mae is null").count()
    assert left.count() < staged.count() and state.version() == 1
    assert rows(runs.staged_top_k(spark, tables_dir, state=state)) == rows(kept)
    assert state.version() == 1


def test_finalising_moves_the_best_trial_once(spark, tables_dir, state):
    before, staged = state.read("model_metadata"), state.read("staged_trials")
    decided = runs.experiment_finalize(spark, tables_dir, state=state, now=NOW)
    after, left = state.read("model_metadata"), state.read("staged_trials")
    stored = {r["experiment_name"]: r for r in after.collect()}
    old = {r["experiment_name"]: r for r in before.collect()}
    best = {r["id"]: r for r in staged.collect()}
    assert decided.count() > 0
    for r in decided.collect():
        row, trial = stored[r["experiment_name"]], best[r["staged_id"]]
        if r["action"] == "keep":
            assert row == old[r["experiment_name"]]
        else:
            assert (row["val_mae"], row["train_mse"], row["experimenter"], row["version"], row["model_core_name"]) == (
                trial["val_mae"], trial["train_mse"], trial["experimenter"], trial["version"], trial["model_name"])
    assert after.count() == before.count() + decided.where("action = 'insert'").count()
    assert left.join(decided, "experiment_name").isEmpty()
    assert staged.count() - left.count() == decided.agg(F.sum("purged")).first()[0]
    assert runs.experiment_finalize(spark, tables_dir, state=state).isEmpty()
    assert state.version() == 1 and rows(state.read("model_metadata")) == rows(after)


def test_promotion_writes_the_registry_once(spark, tables_dir, state):
    before = state.read("champions")
    decided = {r["model_name"]: r for r in runs.champion_promotion(spark, tables_dir, state=state, now=NOW).collect()}
    after = state.read("champions")
    live = {r["model_name"]: r for r in after.where("alias = 'production'").collect()}
    assert all((live[m]["run_id"], live[m]["metric_score"]) == (r["run_id"], r["metric_score"]) for m, r in decided.items())
    assert rows(after.where("alias <> 'production'")) == rows(before.where("alias <> 'production'").distinct())
    runs.champion_promotion(spark, tables_dir, state=state)
    assert state.version() == 1 and rows(state.read("champions")) == rows(after)


def test_job_that_stops_halfway_changes_nothing(spark, tables_dir, state, monkeypatch):
    """The second of two snapshots can't be written."""
    from cairn.sources import state as module

    written, write = [], module.write_snapshot

    def failing(df, path):
        if written:
            raise OSError("lost")
        written.append(path)
        return write(df, path)

    before = {t: rows(state.read(t)) for t in runs.REGISTRY_TABLES}
    monkeypatch.setattr(module, "write_snapshot", failing)
    with pytest.raises(OSError):
        runs.experiment_finalize(spark, tables_dir, state=state)
    assert written and state.version() == 0
    assert {t: rows(state.read(t)) for t in runs.REGISTRY_TABLES} == before
    monkeypatch.undo()
    runs.experiment_finalize(spark, tables_dir, state=state)
    assert state.version() == 1


def test_only_one_of_two_changes_succeeds(spark, tmp_path):
    one = state_of(spark, str(tmp_path / "s"), {"t": "somewhere"})
    other = State(spark, one.root)
    one.point({"t": "here"}, 0)
    with pytest.raises(Exception, match="exist"):
        other.point({"t": "there"}, 0)
    assert other.paths() == {"t": "here"}
