"""Orders are counted only for the parts in question."""

from quarry.operators.retail import frequent_parts


def test_frequent_parts_among_those_asked_for(spark):
    lines = spark.sql("""
        SELECT part AS l_partkey, number AS o_orderkey, make_date(year, 3, 1) AS o_orderdate
        FROM VALUES (1, 10, 1995), (1, 11, 1995), (1, 12, 1995), (2, 10, 1995), (2, 11, 1995), (2, 12, 1995),
                    (3, 10, 1995), (3, 10, 1995), (3, 11, 1995), (4, 10, 1995), (4, 11, 1995), (4, 20, 1996) AS t(part, number, year)""")
    asked = spark.sql("SELECT * FROM VALUES (1), (3), (4), (5) AS t(b_partkey)")
    assert [r.f_partkey for r in frequent_parts(lines, asked, 2).collect()] == [1]
