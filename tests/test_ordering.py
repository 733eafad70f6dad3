"""Row numbers follow the sort order across partitions."""

from pyspark.sql import functions as F

from reelscope.operators.ordering import number_rows, tag_order


def test_numbers_are_consecutive_in_sort_order(spark, tmp_path):
    df = spark.range(0, 5000, numPartitions=7).withColumn("v", (F.col("id") * 37) % 1001)
    tagged = tag_order(df.orderBy(F.desc("v"), "id"))
    path = str(tmp_path / "tagged")
    tagged.write.parquet(path)
    numbered = number_rows(spark.read.parquet(path), "n", start=2).collect()
    by_number = [(r.v, r.id) for r in sorted(numbered, key=lambda r: r.n)]
    assert [r.n for r in sorted(numbered, key=lambda r: r.n)] == list(range(2, 5002))
    assert by_number == sorted(by_number, key=lambda t: (-t[0], t[1]))


def test_numbering_restarts_within_groups(spark, tmp_path):
    paths = []
    for g, n in [("a", 300), ("b", 0), ("c", 1200)]:
        path = str(tmp_path / g)
        tag_order(spark.range(n, numPartitions=5).orderBy(F.desc("id"))).write.parquet(path)
        paths.append((g, path))
    union = None
    for g, path in paths:
        part = spark.read.parquet(path).withColumn("g", F.lit(g))
        union = part if union is None else union.unionByName(part)
    got = number_rows(union, "n", within=["g"]).collect()
    for g, size in [("a", 300), ("c", 1200)]:
        mine = sorted((r.n, r.id) for r in got if r.g == g)
        assert [n for n, _ in mine] == list(range(1, size + 1))
        assert [i for _, i in mine] == list(range(size - 1, -1, -1))
