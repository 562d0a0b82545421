from lendlens.sources.ledger import once_per_transaction


def test_copies_of_lines_are_dropped_with_one_sort(spark):
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (1, "a"), (3, None), (1, "a")], "txn_id long, account_id string")
    kept = once_per_transaction(lines)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a"), (2, "b"), (3, None)]
    plan = once_per_transaction(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
