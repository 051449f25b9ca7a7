"""Repeated keys are counted in as many tasks as the table needs."""

from terraloom.plans import quality


def test_keys_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_PER_TASK", 20)
    rows = spark.createDataFrame([(f"K{k}",) for k in range(97)] + [("K5",), (None,), (None,)], "pid string")
    found = quality.duplicate_keys(rows, "made_up", ["pid"])
    assert found.rdd.getNumPartitions() == 6
    assert {tuple(r) for r in found.collect()} == {("made_up", "K5", 2), ("made_up", None, 2)}
