import random

from lendlens.llm import sharding


def test_shards_fit_and_only_large_ones_are_split(spark, tmp_path):
    rng = random.Random(2)
    rows = [(i, "x" * rng.choice([0, 10, 300, 3000]), "s") for i in range(3000)] + [(9000, None, "s"), (None, "abc", "s"), (9001, "y" * 9000, "s")]
    rows += [(9002, "z" * 3000, "s")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    for bits in (16, 4):
        out = sharding.assign_shards(docs, limit=8000, bits=bits).collect()
        assert len(out) == len(rows) and sum(r["n_bytes"] for r in out) == sum(len(t or "") for _, t, _ in rows)
        size = {}
        for r in out:
            size[r["shard"]] = size.get(r["shard"], 0) + r["n_bytes"]
        large = {r["shard"] for r in out if r["oversized"]}
        assert {s for s, n in size.items() if n > 8000} == large and len(large) == 2
        for s in size:
            assert not any(t != s and t.startswith(s) for t in size)
            if s:  # the prefix above was too large
                assert sum(n for t, n in size.items() if t.startswith(s[:-1])) > 8000
    assert {r["shard"] for r in sharding.assign_shards(docs, 1 << 40).collect()} == {""}
    assert sharding.assign_shards(docs.limit(0)).count() == 0
    sharding.write_shards(docs, str(tmp_path / "out"), 100_000)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.select("shard_").distinct().count() > 1
    assert sorted(map(str, written.drop("shard_").collect())) == sorted(map(str, docs.collect()))
