from pyspark.sql import functions as F

from starhouse.operators.keys import ids_above


def test_batches_in_order_get_the_ids_of_one_load(spark):
    stored = spark.createDataFrame([], "member_id long")
    seqs = [3 + 7 * i + i % 3 for i in range(60)]
    for low in range(0, 60, 3):
        members = spark.createDataFrame([(s,) for s in seqs[low: low + 3]], "first_seq long")
        new = members.select(ids_above(stored, "member_id", "first_seq", members).alias("member_id")).collect()
        stored = spark.createDataFrame([*stored.collect(), *new], "member_id long")
    assert sorted(r.member_id for r in stored.collect()) == seqs


def test_late_batches_get_ids_above_the_stored_ones(spark):
    stored = spark.createDataFrame([(50,)], "member_id long")
    members = spark.createDataFrame([(-4,), (2,)], "first_seq long")
    assert {r[0] for r in members.select(ids_above(stored, "member_id", "first_seq", members)).collect()} == {51, 57}
    assert {r[0] for r in members.select(ids_above(stored.where(F.lit(False)), "member_id", "first_seq", members)).collect()} == {-4, 2}
