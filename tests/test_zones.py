import random

from cellcast.operators.links import linked_groups
from cellcast.plans.zones import busy_cells, zones
from tests.rows import train_rows


def test_cells_touch_at_corners_and_across_the_date_line(spark):
    # The first and the last cell north of the equator meet at 180 degrees; s00000 and 7zzzzz touch at a corner.
    cells = ["800000", "xbpbpb", "s00000", "7zzzzz", "s00009", "u00000"]
    busy = spark.createDataFrame([(h, c, 0.5) for h in (3, 14) for c in cells if (h, c) != (14, "xbpbpb")], "hour int, cell string, mean_demand double")
    found = {(r.hour, r.cell): (r.zone, r.zone_cells) for r in zones(busy).collect()}
    assert found[3, "800000"] == found[3, "xbpbpb"] == ("800000", 2)
    assert found[3, "s00000"] == found[3, "7zzzzz"] == ("7zzzzz", 2)
    assert found[14, "800000"] == ("800000", 1) and found[3, "u00000"] == ("u00000", 1)
    assert len(found) == 11


def test_long_hashes_and_letter_case_share_a_cell(spark):
    rows = [("W4RK7D", 0.9), ("w4rk7dxx", 0.7), ("w4rk7", 0.9), ("w4rk7f", 0.1), ("w4rk7f", float("inf")), (None, 1.0)]
    train = train_rows(spark, [dict(Index=i, geohash=g, timestamp="5:0", demand=d) for i, (g, d) in enumerate(rows)])
    assert [(r.cell, round(r.mean_demand, 9)) for r in busy_cells(train).collect()] == [("w4rk7d", 0.8)]
    assert zones(busy_cells(train.limit(0))).count() == 0


def test_groups_of_a_long_chain_in_random_order(spark):
    names = [f"{i:03}" for i in random.Random(5).sample(range(1000), 90)]
    pairs = [p for a, b in zip(names, names[1:]) if a != names[44] for p in ((a, b), (b, a))]
    found = dict(linked_groups(spark.createDataFrame([(n,) for n in names], "node string"), spark.createDataFrame(pairs, "node string, other string")).collect())
    assert found == {n: min(part) for part in (names[:45], names[45:]) for n in part}
