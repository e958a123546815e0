import random

from stationflow.operators.groups import connected


def test_a_long_chain_needs_few_rounds(spark):
    ids = list(range(2000))
    random.Random(3).shuffle(ids)
    chains = [ids[:1500], ids[1500:1990], *[[i] for i in ids[1990:]]]
    links = [link for c in chains for a, b in zip(c, c[1:]) for link in ((a, b), (b, a))]
    spark.sparkContext.setJobGroup("chain", "groups of a long chain")
    try:
        got = {r.id: r.label for r in connected(spark.createDataFrame([(i,) for i in ids], "id long"),
                                                spark.createDataFrame(links, "a long, b long")).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {i: min(c) for c in chains for i in c}
    assert jobs < 150
