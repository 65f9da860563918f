"""Neighbouring outlines and spellings of counties. All outlines and odd spellings here are made up for the test."""

import random

import duckdb
import pytest

from regionpanel.functions.columns import name_key
from regionpanel.plans import crosswalk, neighbours

from .conftest import assert_same_rows, duck

NAN = float("nan")
SHAPES = "shape_id string, name string, detailed_name string, state string, lons array<double>, lats array<double>"


def shape(name, points):
    return (name, name, name, "qa", [float(x) for x, _ in points], [float(y) for _, y in points])


def square(x, y, size=1.0):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size)]


@pytest.fixture(scope="module")
def found(spark):
    def pairs(rows):
        df = spark.createDataFrame(rows, SHAPES)
        return {tuple(r) for r in neighbours.neighbours(df).collect()}

    return pairs


def test_kinds_of_neighbours(found):
    gap = [(NAN, NAN)]
    rows = [
        shape("a", square(0, 0)),
        shape("shares an edge", square(1, 0)),
        shape("touches a corner", square(-1, -1)),
        shape("touches inside an edge", [(0.5, 1), (0.7, 1.5), (0.3, 1.5)]),
        shape("inside", square(0.4, 0.4, 0.1)),
        shape("a step away", square(0, -2.000001)),
        shape("two rings", square(10, 10) + gap + square(0.2, 0.2, 0.05)),
        shape("around all", square(-50, -50, 200)[::-1]),
        shape("far", square(100, 300)),
        shape("one point on a border", [(100.5, 300)]),
        shape("no points", []),
        shape("half a vertex", [(NAN, 5), (5, NAN)]),
    ]
    near = {b for a, b in found(rows) if a == "a"}
    assert near == {"shares an edge", "touches a corner", "touches inside an edge", "inside", "two rings", "around all"}
    assert {b for a, b in found(rows) if a == "far"} == {"one point on a border"}
    assert not {"no points", "half a vertex"} & {a for a, _ in found(rows)}


def test_neighbours_equal_all_pairs_of_edges(spark, found):
    dice = random.Random(3)
    rows = []
    for k in range(70):
        x, y, size = dice.uniform(0, 20), dice.uniform(0, 20), dice.choice([0.05, 0.5, 3, 12])
        points = []
        for _ in range(dice.choice([1, 1, 2])):
            ring = [(round(x + size * dice.random(), dice.choice([0, 6])), round(y + size * dice.random(), 6)) for _ in range(dice.randrange(1, 9))]
            points += ([(NAN, NAN)] if points else []) + ring
        rows.append(shape(f"s{k}", points))
    con = duckdb.connect()
    con.execute("CREATE TABLE county_shapes (shape_id VARCHAR, lons DOUBLE[], lats DOUBLE[])")
    con.executemany("INSERT INTO county_shapes VALUES (?, ?, ?)", [(r[0], r[4], r[5]) for r in rows])
    want = set(con.execute(neighbours.NEIGHBOURS_SQL).fetchall())
    assert found(rows) == want and len(want) > 100


def test_jobs_equal_their_sql(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        assert_same_rows(neighbours.access_score_job(spark, folder), duck(folder), neighbours.ACCESS_SCORE_SQL)
        assert_same_rows(crosswalk.county_crosswalk_job(spark, folder), duck(folder), crosswalk.COUNTY_CROSSWALK_SQL)


def test_spellings_and_ambiguous_names(spark):
    same = ["Pelteridgeña County ", "PELTERIDGENA", "pelteridgeña", "\tPelteridgeña", "COUNTY Pelteridgena"]
    rows = spark.createDataFrame([(n,) for n in [*same, "San  Osmo Field", "san osmo field county", None]], "name string")
    keys = [r[0] for r in rows.select(name_key("name")).collect()]
    assert set(keys[: len(same)]) == {"pelteridgena"} and set(keys[len(same) :]) == {"san osmo field", None}
    areas = spark.createDataFrame([("Ána County", 1), ("ana", 1), ("Bo", 2), ("BÖ", 3), (None, 4)], "name string, area int")
    named = spark.createDataFrame([("ANA",), ("ANA",), ("bo",), ("Rest of State",), (None,)], "name string")
    got = {tuple(r) for r in crosswalk.county_crosswalk({"income": areas}, {"sales": named}).collect()}
    assert got == {
        ("income", "Ána County", 1), ("income", "ana", 1), ("income", "Bo", None), ("income", "BÖ", None),
        ("sales", "ANA", 1), ("sales", "bo", None), ("sales", "Rest of State", None),
    }
